SELECT * FROM order_reviews_t
