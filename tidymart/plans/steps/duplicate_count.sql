SELECT n_duplicates FROM table_counts WHERE table_name = 'geolocation'
