SELECT * REPLACE (trunc(review_score)::BIGINT AS review_score) FROM order_reviews_n
