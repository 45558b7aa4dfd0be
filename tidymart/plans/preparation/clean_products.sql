SELECT * FROM kept_products
