SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       count(*) AS n_items, count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0) AS revenue
FROM order_items_d JOIN latest_orders USING (order_id)
LEFT JOIN first_products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
