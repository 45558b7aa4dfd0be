WITH header_fields AS (
    SELECT file_id, (generate_subscripts(header, 1) - 1)::INT AS position, unnest(header) AS column_name
    FROM export_headers WHERE file_id NOT IN (SELECT file_id FROM export_records WHERE is_overlong)
),
texts AS (
    SELECT file_id, position, column_name, fields[position + 1] AS text
    FROM header_fields LEFT JOIN export_records USING (file_id)
)
SELECT file_id, position, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '[+-]?\d+')) AND count(try_cast(text AS BIGINT)) = count(text)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(text) AS n_present
FROM texts GROUP BY ALL
