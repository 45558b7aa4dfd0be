WITH patterns AS (
    SELECT table_name, row_no, (count(*) - count(text))::INT AS n_columns,
           coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (text IS NULL), '-') AS pattern
    FROM cells GROUP BY ALL
)
SELECT table_name, pattern, n_columns, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM patterns GROUP BY table_name, pattern, n_columns
