SELECT table_name, n_rows, n_columns FROM table_counts
