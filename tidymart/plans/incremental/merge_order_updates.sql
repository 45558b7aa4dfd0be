SELECT order_id, * EXCLUDE (order_id) FROM shop_orders_t
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
