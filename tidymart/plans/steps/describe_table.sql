SELECT * EXCLUDE (table_name) FROM column_statistics WHERE table_name = 'products'
