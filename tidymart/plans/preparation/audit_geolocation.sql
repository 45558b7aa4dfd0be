SELECT column_name, metric, value FROM audit_metrics
WHERE table_name = 'geolocation' AND metric IN ('n_rows', 'n_columns', 'n_missing', 'n_duplicates', 'n_present')
