SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM kept_orders GROUP BY ALL
