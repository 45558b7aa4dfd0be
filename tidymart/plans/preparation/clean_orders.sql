SELECT * FROM kept_orders
