WITH kept AS (
    SELECT 'products' AS table_name, row_no FROM kept_products
    UNION ALL SELECT 'order_reviews', row_no FROM kept_reviews
),
sides AS (
    SELECT table_name, column_name, number AS x, number AS before, NULL::DOUBLE AS after FROM cells
    UNION ALL
    SELECT table_name, column_name, trunc(number), NULL, trunc(number) FROM cells JOIN kept USING (table_name, row_no)
),
gaps AS (
    SELECT *, abs(count(before) OVER up_to / nullif(count(before) OVER whole, 0)
                  - count(after) OVER up_to / nullif(count(after) OVER whole, 0)) AS gap
    FROM sides WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT table_name, column_name, count(before) AS n_before, count(after) AS n_after, avg(before) AS mean_before,
       avg(after) AS mean_after, max(gap) AS max_gap
FROM data_columns LEFT JOIN gaps USING (table_name, column_name)
WHERE table_name IN ('products', 'order_reviews') AND data_type <> 'string' GROUP BY ALL
