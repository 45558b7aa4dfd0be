WITH items AS (
    SELECT order_id, count(*) AS n_items, sum(price) AS price_total, sum(freight_value) AS freight_total
    FROM order_items_d GROUP BY ALL
),
payments AS (SELECT order_id, sum(payment_value) AS paid_total FROM order_payments_d GROUP BY ALL)
SELECT order_id, order_status, order_purchase_timestamp AS purchased_at, delivery_days, delay_days, customer_state,
       review_score, coalesce(n_items, 0) AS n_items, price_total, freight_total, paid_total
FROM latest_orders
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN order_scores USING (order_id)
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
