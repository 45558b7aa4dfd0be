WITH usual AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_state AS usual_state
    FROM geolocation_n WHERE geolocation_state IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, usual_state) = 1
),
addresses(table_name, row_no, zip_prefix, state) AS (
    SELECT 'shop_customers', row_no, customer_zip_code_prefix, customer_state FROM shop_customers_n
    UNION ALL
    SELECT 'sellers', row_no, seller_zip_code_prefix, seller_state FROM sellers_n
)
FROM addresses JOIN usual USING (zip_prefix) WHERE state IS DISTINCT FROM usual_state
