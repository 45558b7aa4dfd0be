SELECT column_name, metric, value FROM audit_metrics WHERE table_name = 'shop_customers' AND metric <> 'n_first'
