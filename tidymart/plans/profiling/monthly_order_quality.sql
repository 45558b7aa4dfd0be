WITH times AS (
    FROM (SELECT *, date_trunc('month', order_purchase_timestamp) AS month FROM shop_orders_t)
    UNPIVOT INCLUDE NULLS (time FOR column_name IN (
        order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    ))
),
months AS (
    SELECT month, column_name, count(*) AS n_rows, count(*) - count(text) AS n_missing,
           count(text) - count(time) AS n_unparsed, (count(*) - count(time)) / count(*) AS bad_share
    FROM times JOIN cells USING (column_name, row_no) WHERE month IS NOT NULL GROUP BY ALL
)
SELECT strftime(this.month, '%Y-%m') AS purchase_month, this.* EXCLUDE (month), previous.bad_share AS previous_share
FROM months this
LEFT JOIN months previous ON previous.column_name = this.column_name AND previous.month = this.month - INTERVAL 1 MONTH
