SELECT * FROM column_counts
