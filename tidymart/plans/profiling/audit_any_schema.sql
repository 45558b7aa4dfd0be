WITH groups(table_name, n_copies, n_missing) AS (
    SELECT 'lineitem', n, list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
    FROM (SELECT *, count(*) AS n
          FROM (SELECT * EXCLUDE (l_quantity, l_extendedprice, l_discount, l_tax),
                       nullif(COLUMNS('quantity|price|discount|tax'), 'NaN'::DOUBLE) FROM lineitem) GROUP BY ALL)
    UNION ALL
    SELECT 'orders', n, list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
    FROM (SELECT * REPLACE (nullif(o_totalprice, 'NaN'::DOUBLE) AS o_totalprice), count(*) AS n
          FROM orders GROUP BY ALL)
    UNION ALL
    SELECT 'events', n, list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
    FROM (SELECT * REPLACE (nullif(value, 'NaN'::DOUBLE) AS value), count(*) AS n FROM events GROUP BY ALL)
    UNION ALL
    SELECT 'documents', n, list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
    FROM (SELECT *, count(*) AS n FROM documents GROUP BY ALL)
    UNION ALL
    SELECT 'embeddings', n, list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])
    FROM (SELECT *, count(*) AS n FROM embeddings GROUP BY ALL)
),
widths(table_name, n_columns) AS (
    VALUES ('lineitem', 11), ('orders', 6), ('events', 6), ('documents', 5), ('embeddings', 3)
)
SELECT table_name, coalesce(sum(n_copies), 0)::BIGINT AS n_rows, n_columns,
       coalesce(sum(n_copies * n_missing), 0)::BIGINT AS n_missing,
       coalesce(sum(n_copies - 1), 0)::BIGINT AS n_duplicates,
       coalesce(sum(n_copies) FILTER (n_missing = 0), 0)::BIGINT AS n_complete,
       count(*) FILTER (n_missing = 0) AS n_clean
FROM widths LEFT JOIN groups USING (table_name) GROUP BY ALL
