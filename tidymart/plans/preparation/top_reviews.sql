SELECT (row_number() OVER (ORDER BY review_score DESC, row_no) - 1)::INT AS position, *
FROM kept_reviews QUALIFY position < 5
