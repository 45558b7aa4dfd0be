SELECT * FROM orders_with_texts
