WITH items AS (
    SELECT row_no, product_category_name, freight_value,
           quantile_cont(freight_value, 0.25) OVER category AS p25,
           quantile_cont(freight_value, 0.75) OVER category AS p75
    FROM order_items_n JOIN first_products USING (product_id) WHERE product_category_name IS NOT NULL
    WINDOW category AS (PARTITION BY product_category_name)
)
SELECT *, CASE WHEN freight_value < p25 THEN 'low' ELSE 'high' END AS side
FROM items WHERE greatest(p25 - freight_value, freight_value - p75) - 1.5 * (p75 - p25) > 0.000001
