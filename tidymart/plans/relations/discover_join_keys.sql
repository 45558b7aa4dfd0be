WITH members AS (
    SELECT table_name, column_name, data_type, text FROM cells JOIN data_columns USING (table_name, column_name)
    WHERE data_type <> 'double' AND text IS NOT NULL
    UNION
    SELECT 'category_translation', column_name, 'string', text
    FROM category_translation UNPIVOT (text FOR column_name IN (product_category_name, product_category_name_english))
),
sized AS (SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS n FROM members)
SELECT a.table_name AS from_table, a.column_name AS from_column, b.table_name AS to_table, b.column_name AS to_column,
       a.n AS n_from, b.n AS n_to, count(*) AS n_shared, count(*) / a.n AS containment
FROM sized a JOIN sized b ON a.data_type = b.data_type AND a.text = b.text AND a.table_name <> b.table_name
GROUP BY 1, 2, 3, 4, 5, 6 HAVING 2 * count(*) >= a.n
