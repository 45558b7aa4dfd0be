WITH rules(rule, column_names) AS (
    VALUES ('RLIKE ''^[0-9a-f]{32}$''', ['customer_id', 'order_id', 'review_id', 'product_id', 'seller_id']),
           ('RLIKE ''^[A-Z]{2}$''', ['geolocation_state', 'customer_state', 'seller_state']),
           ('RLIKE ''^[a-z0-9_]+$''', ['product_category_name']),
           ('BETWEEN -90 AND 90', ['geolocation_lat']),
           ('BETWEEN -180 AND 180', ['geolocation_lng']),
           ('> 0', ['price', 'payment_installments', 'payment_value', 'product_weight_g']),
           ('>= 0', ['freight_value']),
           ('IN (1, 2, 3, 4, 5)', ['review_score']),
           ('IN (''credit_card'', ''debit_card'', ''bank_slip'', ''voucher'')', ['payment_type']),
           ('IN (''created'', ''approved'', ''invoiced'', ''processing'', ''shipped'', ''delivered'', ''canceled'', '
            || '''unavailable'')', ['order_status'])
),
checked AS (
    SELECT table_name, column_name, rule, row_no, text,
           CASE WHEN rule LIKE 'RLIKE%' THEN regexp_matches(text, rule[8:-2])
                WHEN rule LIKE 'IN (''%' THEN list_contains(regexp_extract_all(rule, '[a-z_]+'), text)
                WHEN rule = 'BETWEEN -90 AND 90' THEN abs(number) <= 90
                WHEN rule = 'BETWEEN -180 AND 180' THEN abs(number) <= 180
                WHEN rule = '> 0' THEN number > 0
                WHEN rule = '>= 0' THEN number >= 0
                ELSE number IN (1, 2, 3, 4, 5) END AS holds
    FROM (SELECT rule, unnest(column_names) AS column_name FROM rules)
    JOIN data_columns USING (column_name) LEFT JOIN cells USING (table_name, column_name, position)
    WHERE position = 0 OR NOT ends_with(column_name, '_id')
)
SELECT table_name, column_name, rule, count(text) AS n_checked, count(*) FILTER (NOT holds) AS n_broken,
       min(row_no) FILTER (NOT holds) AS first_row_no
FROM checked GROUP BY ALL
