SELECT * FROM order_items_n ORDER BY freight_value DESC NULLS LAST, row_no
