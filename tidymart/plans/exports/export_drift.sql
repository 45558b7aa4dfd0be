WITH fields AS (
    SELECT table_name, column_name, fields[position + 1] AS text
    FROM loaded_records JOIN data_columns USING (table_name)
),
sides AS (
    SELECT table_name, column_name, number AS known, NULL::DOUBLE AS delivered FROM cells WHERE number IS NOT NULL
    UNION ALL
    SELECT table_name, column_name, NULL, text::DOUBLE FROM fields
    WHERE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
),
gaps AS (
    SELECT *, abs(count(known) OVER up_to / nullif(count(known) OVER whole, 0)
                  - count(delivered) OVER up_to / nullif(count(delivered) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY coalesce(known, delivered))
)
SELECT table_name, column_name, count(known) AS n_in_table, count(delivered) AS n_in_files, avg(known) AS table_mean,
       avg(delivered) AS files_mean, max(gap) AS max_gap
FROM data_columns LEFT JOIN gaps USING (table_name, column_name) WHERE data_type <> 'string' GROUP BY ALL
