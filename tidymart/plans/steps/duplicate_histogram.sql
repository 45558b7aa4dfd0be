SELECT row_no NOT IN (SELECT row_no FROM order_items_d) AS is_duplicate, count(*) AS count
FROM order_items_n GROUP BY 1
