SELECT * FROM shop_orders_t
