WITH times AS (
    FROM (SELECT row_no, COLUMNS('_(timestamp|at|date)$') FROM shop_orders_t)
    UNPIVOT (time FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    FROM (SELECT row_no, review_creation_date, review_answer_timestamp FROM order_reviews_t)
    UNPIVOT (time FOR column_name IN (review_creation_date, review_answer_timestamp))
    UNION ALL
    SELECT row_no, 'shipping_limit_date', shipping_limit_date FROM order_items_t
)
SELECT table_name, column_name, count(row_no) - count(text) AS n_missing,
       count(time) FILTER (text LIKE '%:%:%') AS n_seconds,
       count(time) FILTER (text LIKE '%:%' AND text NOT LIKE '%:%:%') AS n_minutes,
       count(time) FILTER (text NOT LIKE '%:%') AS n_date_only,
       count(text) - count(time) AS n_unparsed, min(time) AS earliest, max(time) AS latest
FROM data_columns LEFT JOIN cells USING (table_name, column_name) LEFT JOIN times USING (column_name, row_no)
WHERE regexp_matches(column_name, '_(timestamp|at|date)$') GROUP BY ALL
