SELECT freight_value FROM order_items_n
