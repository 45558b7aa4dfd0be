SELECT file_id, record_no, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
       fields[4] AS order_purchase_timestamp, fields[5] AS order_approved_at,
       fields[6] AS order_delivered_carrier_date, fields[7] AS order_delivered_customer_date,
       fields[8] AS order_estimated_delivery_date
FROM loaded_records WHERE table_name = 'shop_orders'
