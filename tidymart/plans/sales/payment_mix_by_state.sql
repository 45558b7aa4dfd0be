SELECT customer_state, payment_type, count(*) AS n_payments,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS share,
       coalesce(sum(payment_value), 0) AS total_value, avg(payment_installments) AS mean_installments
FROM order_payments_d JOIN latest_orders USING (order_id) JOIN first_customers USING (customer_id)
WHERE customer_state IS NOT NULL AND payment_type IS NOT NULL GROUP BY customer_state, payment_type
