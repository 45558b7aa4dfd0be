WITH lost(parent_table, column_name, text) AS (
    (SELECT 'shop_orders', 'order_id', order_id FROM shop_orders_n
     EXCEPT SELECT 'shop_orders', 'order_id', order_id FROM kept_orders)
    UNION ALL
    (SELECT 'products', 'product_id', product_id FROM products_n
     EXCEPT SELECT 'products', 'product_id', product_id FROM kept_products)
    UNION ALL
    (SELECT 'sellers', 'seller_id', seller_id FROM sellers_n
     EXCEPT SELECT 'sellers', 'seller_id', seller_id FROM kept_sellers)
)
SELECT table_name AS child_table, row_no, parent_table, text AS parent_id
FROM cells JOIN lost USING (column_name, text) WHERE table_name <> parent_table
