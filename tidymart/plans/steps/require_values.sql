SELECT * FROM shop_orders_n WHERE order_purchase_timestamp IS NOT NULL
