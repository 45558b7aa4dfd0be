SELECT column_name, n_rows, n_missing, count, mean, std, min, max
FROM column_statistics JOIN column_counts USING (table_name, column_name) WHERE table_name = 'order_items'
