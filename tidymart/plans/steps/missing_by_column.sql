SELECT column_name, n_missing FROM column_counts WHERE table_name = 'order_reviews'
