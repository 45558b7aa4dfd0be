WITH sales AS (
    SELECT seller_id, count(*) AS n_items, coalesce(sum(price), 0) AS revenue FROM order_items_d GROUP BY ALL
),
outcomes AS (
    SELECT seller_id, count(order_id) AS n_orders, count(*) FILTER (delay_days > 0) AS n_late,
           avg(review_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items_n)
    LEFT JOIN latest_orders USING (order_id) LEFT JOIN order_scores USING (order_id) GROUP BY ALL
)
FROM sales JOIN outcomes USING (seller_id)
