SELECT * FROM column_statistics
