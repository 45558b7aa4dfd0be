SELECT table_name, rows_out AS n_rows, n_columns
FROM prepared_counts
JOIN (VALUES ('products', 9), ('sellers', 4), ('shop_orders', 13), ('order_reviews', 5))
    AS widths(table_name, n_columns) USING (table_name)
