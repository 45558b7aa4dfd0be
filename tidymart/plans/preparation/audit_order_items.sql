SELECT column_name, metric, value FROM audit_metrics
WHERE table_name = 'order_items'
  AND (metric IN ('n_rows', 'n_columns', 'n_present')
       OR metric IN ('n_first', 'n_duplicates') AND value > 0
       OR column_name = 'freight_value')
