SELECT n_missing FROM table_counts WHERE table_name = 'geolocation'
