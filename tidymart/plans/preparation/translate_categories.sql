SELECT row_no, product_id, product_category_name, product_category_name_english
FROM kept_products LEFT JOIN category_translation USING (product_category_name)
