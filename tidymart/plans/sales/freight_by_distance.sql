WITH trips AS (
    SELECT freight_value, 2 * 6371 * asin(sqrt(least(1, greatest(0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
           )))) AS km
    FROM order_items_d
    JOIN first_sellers USING (seller_id) JOIN latest_orders USING (order_id) JOIN first_customers USING (customer_id)
    JOIN zip_medians a ON a.zip_prefix = seller_zip_code_prefix
    JOIN zip_medians b ON b.zip_prefix = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL
)
SELECT (floor(km / 100) * 100)::INT AS from_km, count(*) AS n_items, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight
FROM trips GROUP BY ALL
