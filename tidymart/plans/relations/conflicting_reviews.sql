SELECT review_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT trunc(review_score)::BIGINT) AS n_scores,
       trunc(arg_min(review_score, row_no))::BIGINT AS first_score,
       trunc(arg_max(review_score, row_no))::BIGINT AS last_score
FROM order_reviews_n WHERE review_id IS NOT NULL GROUP BY ALL HAVING n_orders > 1 OR n_scores > 1
