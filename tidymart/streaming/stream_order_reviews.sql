SELECT DISTINCT order_id, review_id, trunc(review_score)::BIGINT AS review_score,
       order_purchase_timestamp AS purchased_at, review_answer_timestamp AS answered_at
FROM shop_orders_t JOIN order_reviews_t USING (order_id) WHERE review_answer_timestamp >= order_purchase_timestamp
