WITH files AS (
    SELECT *, status <> 'loaded' OR file_id IN (SELECT file_id FROM export_scores WHERE score IS NULL) AS is_refused
    FROM export_statuses
),
accepted AS (
    SELECT table_name, list_resize(fields, width) AS texts, width - list_count(fields) AS n_missing,
           regexp_full_match(fields[4], '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)?')
               AND try_strptime(fields[4], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) IS NOT NULL
               AS has_purchase
    FROM export_records SEMI JOIN (FROM files WHERE NOT is_refused) USING (file_id)
)
SELECT table_name, n_files, n_refused, count(texts) AS rows_in, coalesce(sum(n_missing), 0)::BIGINT AS n_missing,
       count(texts) - count(DISTINCT texts) AS n_duplicates,
       CASE WHEN table_name IN ('products', 'sellers') THEN count(DISTINCT texts) FILTER (n_missing = 0)
            WHEN table_name = 'shop_orders' THEN count(DISTINCT texts) FILTER (has_purchase)
            WHEN table_name = 'order_reviews' THEN count(DISTINCT texts[:1])
            ELSE count(texts) END AS rows_out
FROM (SELECT table_name, count(*) AS n_files, count(*) FILTER (is_refused) AS n_refused FROM files GROUP BY ALL)
LEFT JOIN accepted USING (table_name) GROUP BY table_name, n_files, n_refused
