WITH counts AS (
    SELECT table_name, column_name, text AS value, count(*) AS n_rows FROM cells
    WHERE text IS NOT NULL AND regexp_matches(column_name, '_(city|state|status|type|category_name)$') GROUP BY ALL
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1)::INT AS position,
       value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM counts QUALIFY position < 10
