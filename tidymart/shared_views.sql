-- Views shared by the jobs' SQL definitions. They continue the WITH clause that definitions.py begins.
record_tables AS (
    SELECT table_name, count(*)::INT AS n_columns, list(column_name ORDER BY position) AS column_names
    FROM data_columns GROUP BY ALL
),
records AS (
    SELECT table_name, row_no, list(text ORDER BY position) AS texts, count(*) - count(text) AS n_missing
    FROM cells GROUP BY ALL
),
table_counts AS (
    SELECT table_name, n_columns, count(row_no) AS n_rows, coalesce(sum(n_missing), 0)::BIGINT AS n_missing,
           count(DISTINCT texts) AS n_first, count(row_no) - count(DISTINCT texts) AS n_duplicates
    FROM record_tables LEFT JOIN records USING (table_name) GROUP BY ALL
),
column_counts AS (
    SELECT table_name, column_name, position, data_type, count(row_no) AS n_rows, count(text) AS n_present,
           count(row_no) - count(text) AS n_missing
    FROM data_columns LEFT JOIN cells USING (table_name, column_name, position) GROUP BY ALL
),
column_statistics AS (
    SELECT table_name, column_name, count(number) AS count, avg(number) AS mean, stddev_samp(number) AS std,
           min(number) AS min, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
           quantile_cont(number, 0.75) AS p75, max(number) AS max
    FROM data_columns LEFT JOIN cells USING (table_name, column_name) WHERE data_type <> 'string' GROUP BY ALL
),
audit_metrics AS (
    FROM (SELECT table_name, '*' AS column_name, COLUMNS('^n_')::DOUBLE FROM table_counts)
    UNPIVOT (value FOR metric IN (n_rows, n_columns, n_missing, n_first, n_duplicates))
    UNION ALL
    SELECT table_name, column_name, 'n_present', n_present FROM column_counts
    UNION ALL
    FROM (SELECT * REPLACE (count::DOUBLE AS count) FROM column_statistics)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (count, mean, std, min, p25, p50, p75, max))
),

-- What cleaning keeps.
kept_products AS (FROM products_d WHERE COLUMNS(*) IS NOT NULL),
kept_sellers AS (FROM sellers_d WHERE COLUMNS(*) IS NOT NULL),
orders_with_texts AS (
    SELECT *, strftime(COLUMNS('^(.*_(?:timestamp|at|date))$'), '%Y-%m-%d %H:%M:%S') AS '\1_clean' FROM shop_orders_t
),
kept_orders AS (
    FROM orders_with_texts SEMI JOIN shop_orders_d USING (row_no) WHERE order_purchase_timestamp IS NOT NULL
),
kept_reviews AS (
    SELECT row_no, review_id, order_id, trunc(review_score)::BIGINT AS review_score, review_creation_date,
           review_answer_timestamp
    FROM order_reviews_t QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
),
prepared_counts AS (
    SELECT table_name, n_rows AS rows_in,
           CASE table_name
               WHEN 'products' THEN (SELECT count(*) FROM kept_products)
               WHEN 'sellers' THEN (SELECT count(*) FROM kept_sellers)
               WHEN 'shop_orders' THEN (SELECT count(*) FROM kept_orders)
               WHEN 'order_reviews' THEN (SELECT count(*) FROM kept_reviews)
               ELSE n_rows
           END AS rows_out,
           n_missing, n_duplicates
    FROM table_counts
),

-- The row that stands for each id.
latest_orders AS (
    SELECT *,
           date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS delivery_days,
           (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days
    FROM shop_orders_t WHERE order_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
),
first_customers AS (
    SELECT * EXCLUDE (row_no) FROM shop_customers_n QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
),
first_sellers AS (
    SELECT * EXCLUDE (row_no) FROM sellers_n QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
),
first_products AS (
    SELECT * EXCLUDE (row_no) FROM products_n QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
),
order_scores AS (
    SELECT order_id, trunc(arg_min(review_score, row_no))::BIGINT AS review_score FROM order_reviews_n GROUP BY ALL
),
zip_medians AS (
    SELECT zip_prefix, count(*) AS n_points, median(lat) AS lat, median(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation_n)
        AS points(zip_prefix, lat, lng)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY zip_prefix
),

-- Delivered files cut into records, of which number 0 is the header.
export_lines AS (
    SELECT file_id, table_name, lines, CASE WHEN contains(lines[1], chr(9)) THEN chr(9) ELSE ',' END AS separator
    FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
          FROM export_files)
),
export_rows AS (
    SELECT file_id, record_no,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field
            IN regexp_extract_all(line || separator, '((?:"[^"]*")+|[^"' || separator || ']*)' || separator, 1)
           ] AS fields
    FROM (SELECT file_id, separator, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
          FROM export_lines)
),
export_headers AS (
    SELECT file_id, table_name, separator, coalesce(fields, []) AS header,
           coalesce(fields = column_names, false) AS header_ok
    FROM export_lines
    LEFT JOIN (FROM export_rows WHERE record_no = 0) USING (file_id)
    LEFT JOIN record_tables USING (table_name)
),
export_records AS (
    SELECT file_id, table_name, header_ok, record_no::BIGINT AS record_no, len(header) AS width,
           len(fields) < len(header) AS is_short, len(fields) > len(header) AS is_overlong,
           [CASE WHEN NOT list_contains(words, field) THEN field END FOR field IN fields] AS fields
    FROM (SELECT *, (SELECT list(word) FROM missing_words) AS words FROM export_headers)
    JOIN export_rows USING (file_id) WHERE record_no > 0
),
export_statuses AS (
    SELECT file_id, table_name,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN file_id IN (SELECT file_id FROM export_records WHERE is_overlong) THEN 'overlong'
                ELSE 'loaded' END AS status
    FROM export_headers
),
loaded_records AS (FROM export_records SEMI JOIN (FROM export_statuses WHERE status = 'loaded') USING (file_id)),
export_scores AS (
    SELECT file_id, record_no, is_overlong, fields[3] AS score_text,
           CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(fields[3] AS DOUBLE) END AS score
    FROM export_records WHERE table_name = 'order_reviews' AND header_ok
)
