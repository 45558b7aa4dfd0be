WITH binned AS (
    SELECT column_name, number,
           CASE WHEN max(number) OVER whole = min(number) OVER whole THEN 0
                ELSE least(19, floor((number - min(number) OVER whole)
                                     / (max(number) OVER whole - min(number) OVER whole) * 20)) END::INT AS bin
    FROM cells
    WHERE number IS NOT NULL AND column_name IN (
        'price', 'freight_value', 'payment_value', 'product_weight_g', 'geolocation_lat', 'geolocation_lng'
    )
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, bin, count(number) AS n_rows, min(number) AS min_value, max(number) AS max_value
FROM (SELECT column_name, unnest(range(20))::INT AS bin FROM (SELECT DISTINCT column_name FROM binned))
LEFT JOIN binned USING (column_name, bin) GROUP BY ALL
