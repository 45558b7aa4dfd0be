SELECT delay_days, count(*) AS n_orders, count(review_score) AS n_reviewed,
       count(*) FILTER (review_score < 3) AS n_low, avg(review_score) AS mean_score
FROM latest_orders LEFT JOIN order_scores USING (order_id) WHERE delay_days IS NOT NULL GROUP BY ALL
