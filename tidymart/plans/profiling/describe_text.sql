WITH counts AS (SELECT table_name, column_name, text, count(*) AS n FROM cells WHERE text IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS count, count(text) AS "unique",
       first(text ORDER BY n DESC, text) AS top, max(n) AS freq
FROM data_columns LEFT JOIN counts USING (table_name, column_name) WHERE data_type = 'string' GROUP BY ALL
