WITH first_reviews AS (
    SELECT order_id, trunc(review_score) AS score, review_answer_timestamp AS answered_at
    FROM order_reviews_t QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
),
sales AS (
    SELECT order_id, seller_id, order_purchase_timestamp AS purchased_at,
           order_delivered_customer_date AS delivered_at, delay_days, score, answered_at
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items_n WHERE seller_id IS NOT NULL)
    JOIN latest_orders USING (order_id) LEFT JOIN first_reviews USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT sale.order_id, sale.seller_id, sale.purchased_at, count(earlier.order_id) AS n_orders,
       count(*) FILTER (earlier.delivered_at < sale.purchased_at) AS n_delivered,
       count(*) FILTER (earlier.delivered_at < sale.purchased_at AND earlier.delay_days > 0) AS n_late,
       count(*) FILTER (earlier.answered_at < sale.purchased_at) AS n_reviews,
       avg(earlier.score) FILTER (earlier.answered_at < sale.purchased_at) AS mean_score
FROM sales AS sale
LEFT JOIN sales AS earlier ON earlier.seller_id = sale.seller_id AND earlier.purchased_at < sale.purchased_at
GROUP BY sale.order_id, sale.seller_id, sale.purchased_at
