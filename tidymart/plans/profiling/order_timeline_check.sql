FROM (
    SELECT row_no,
           date_diff('second', order_approved_at, order_purchase_timestamp) AS approval,
           date_diff('second', order_delivered_carrier_date, order_approved_at) AS handover,
           date_diff('second', order_delivered_customer_date, order_delivered_carrier_date) AS delivery,
           date_diff('second', order_estimated_delivery_date, order_purchase_timestamp) AS estimate
    FROM shop_orders_t
) UNPIVOT (seconds_early FOR rule IN (approval, handover, delivery, estimate))
WHERE seconds_early > 0
