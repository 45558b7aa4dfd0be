SELECT * FROM products_n WHERE COLUMNS(*) IS NOT NULL
