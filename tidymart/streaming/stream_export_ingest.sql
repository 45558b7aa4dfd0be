SELECT file_id, table_name, status, count(record_no) AS n_stored,
       coalesce(sum(width - list_count(fields)), 0)::BIGINT AS n_missing
FROM export_statuses LEFT JOIN loaded_records USING (file_id, table_name) GROUP BY ALL
