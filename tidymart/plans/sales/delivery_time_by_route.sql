SELECT seller_state, customer_state, count(*) AS n_orders, avg(delivery_days) AS mean_days,
       quantile_cont(delivery_days, 0.5) AS median_days, quantile_cont(delivery_days, 0.9) AS p90_days
FROM (SELECT DISTINCT order_id, seller_state FROM order_items_n JOIN first_sellers USING (seller_id))
JOIN latest_orders USING (order_id) JOIN first_customers USING (customer_id)
WHERE delivery_days >= 0 AND seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL
