SELECT row_number() OVER (ORDER BY review_score DESC, row_no) - 1 AS position, row_no, review_id, review_score
FROM kept_reviews
