WITH links(child_table, child_column, parent_table, parent_column) AS (
    VALUES ('shop_orders', 'customer_id', 'shop_customers', 'customer_id'),
           ('order_items', 'order_id', 'shop_orders', 'order_id'),
           ('order_payments', 'order_id', 'shop_orders', 'order_id'),
           ('order_reviews', 'order_id', 'shop_orders', 'order_id'),
           ('order_items', 'product_id', 'products', 'product_id'),
           ('order_items', 'seller_id', 'sellers', 'seller_id'),
           ('shop_customers', 'customer_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
           ('sellers', 'seller_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
           ('products', 'product_category_name', 'category_translation', 'product_category_name')
),
keys AS (
    SELECT table_name, column_name, text FROM cells
    UNION ALL SELECT 'category_translation', 'product_category_name', product_category_name FROM category_translation
),
children AS (
    SELECT child_table, parent_table, text, count(*) AS n
    FROM links JOIN keys ON table_name = child_table AND column_name = child_column GROUP BY ALL
),
parents AS (
    SELECT DISTINCT child_table, parent_table, text, true AS is_known
    FROM links JOIN keys ON table_name = parent_table AND column_name = parent_column WHERE text IS NOT NULL
)
SELECT child_table, parent_table, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_missing,
       coalesce(sum(n) FILTER (text IS NOT NULL AND is_known IS NULL), 0)::BIGINT AS n_orphans,
       count(text) FILTER (is_known IS NULL) AS n_orphan_keys, count(text) FILTER (n IS NULL) AS n_unused_keys
FROM links
LEFT JOIN (FROM children FULL JOIN parents USING (child_table, parent_table, text)) USING (child_table, parent_table)
GROUP BY ALL
