WITH steps(table_name, step, step_no, n_columns) AS (
    VALUES ('products', 'read', 0, 9), ('products', 'drop_incomplete', 1, 9), ('products', 'drop_duplicates', 2, 9),
           ('sellers', 'read', 0, 4), ('sellers', 'drop_incomplete', 1, 4), ('sellers', 'drop_duplicates', 2, 4),
           ('shop_orders', 'read', 0, 8), ('shop_orders', 'drop_duplicates', 1, 8),
           ('shop_orders', 'parse_times', 2, 8), ('shop_orders', 'add_clean', 3, 13),
           ('shop_orders', 'require_purchase', 4, 13),
           ('order_reviews', 'read', 0, 7), ('order_reviews', 'parse_times', 1, 7),
           ('order_reviews', 'drop_comments', 2, 5), ('order_reviews', 'first_per_id', 3, 5)
),
step_rows(table_name, step, n_missing) AS (
    SELECT table_name, 'read', n_missing FROM records
    UNION ALL SELECT table_name, 'drop_incomplete', 0 FROM records WHERE n_missing = 0
    UNION ALL SELECT 'products', 'drop_duplicates', 0 FROM kept_products
    UNION ALL SELECT 'sellers', 'drop_duplicates', 0 FROM kept_sellers
    UNION ALL SELECT 'shop_orders', 'drop_duplicates', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM shop_orders_d
    UNION ALL SELECT 'shop_orders', 'parse_times', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM shop_orders_t SEMI JOIN shop_orders_d USING (row_no)
    UNION ALL SELECT 'shop_orders', 'add_clean', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM orders_with_texts SEMI JOIN shop_orders_d USING (row_no)
    UNION ALL SELECT 'shop_orders', 'require_purchase', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM kept_orders
    UNION ALL SELECT 'order_reviews', 'parse_times', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM order_reviews_t
    UNION ALL SELECT 'order_reviews', 'drop_comments', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM (SELECT * EXCLUDE (review_comment_title, review_comment_message) FROM order_reviews_t)
    UNION ALL SELECT 'order_reviews', 'first_per_id', list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
              FROM kept_reviews
)
SELECT table_name, step, step_no, count(n_missing) AS n_rows, n_columns,
       coalesce(sum(n_missing), 0)::BIGINT AS n_missing
FROM steps LEFT JOIN step_rows USING (table_name, step) GROUP BY ALL
