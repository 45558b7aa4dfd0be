SELECT * FROM shop_orders_d
