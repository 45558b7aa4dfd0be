SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM shop_orders_t WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
