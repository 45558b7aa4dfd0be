SELECT * REPLACE (strftime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date) FROM order_items_t
