SELECT min(row_no) AS row_no, max(row_no) AS last_row_no, * EXCLUDE (row_no)
FROM products_n WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
