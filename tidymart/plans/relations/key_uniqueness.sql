WITH keyed AS (
    SELECT *, CASE WHEN table_name IN ('order_items', 'order_payments') THEN texts[:2] ELSE texts[:1] END AS key
    FROM records
),
keys AS (
    SELECT table_name, key, list_count(key) = len(key) AS is_whole, count(*) AS n, count(DISTINCT texts) AS n_variants
    FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS n_missing_key,
       count(*) FILTER (is_whole) AS n_keys, count(*) FILTER (is_whole AND n > 1) AS n_repeated,
       count(*) FILTER (is_whole AND n_variants > 1) AS n_conflicting, coalesce(max(n) FILTER (is_whole), 0) AS max_rows
FROM record_tables LEFT JOIN keys USING (table_name) WHERE table_name <> 'geolocation' GROUP BY ALL
