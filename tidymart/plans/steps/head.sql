SELECT * FROM shop_orders_n ORDER BY row_no LIMIT 5
