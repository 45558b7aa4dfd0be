SELECT table_name, CASE WHEN table_name IN ('shop_orders', 'order_reviews') THEN 2 ELSE 1 END AS finished_in_run,
       rows_out AS n_rows
FROM prepared_counts
