WITH counts AS (
    SELECT file_id, count(record_no) AS n_records, count(*) FILTER (is_short) AS n_short,
           count(*) FILTER (is_overlong) AS n_overlong
    FROM export_files LEFT JOIN export_records USING (file_id) GROUP BY ALL
),
repeats AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY table_name, content), file_id) AS repeat_of FROM export_files
)
SELECT file_id, CASE separator WHEN ',' THEN 'comma' ELSE 'tab' END AS separator, len(header)::INT AS n_columns,
       header_ok, n_records, n_short, n_overlong, repeat_of
FROM export_headers JOIN counts USING (file_id) JOIN repeats USING (file_id)
