SELECT * FROM prepared_counts
