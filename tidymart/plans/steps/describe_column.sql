SELECT * EXCLUDE (table_name) FROM column_statistics WHERE column_name = 'freight_value'
