SELECT items.row_no, order_id, product_id, seller_id, price, freight_value, product_category_name,
       product_category_name_english, product_weight_g, seller_city, seller_state
FROM order_items_d items
LEFT JOIN (FROM kept_products QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)) USING (product_id)
LEFT JOIN (FROM kept_sellers QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)) USING (seller_id)
LEFT JOIN category_translation USING (product_category_name)
