SELECT * FROM order_reviews_n QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
