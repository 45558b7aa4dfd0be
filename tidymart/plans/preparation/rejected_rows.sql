WITH compared AS (
    SELECT *, min(row_no) OVER (
               PARTITION BY table_name, CASE WHEN table_name = 'order_reviews' THEN texts[:1] ELSE texts END
           ) AS original
    FROM records WHERE table_name IN ('products', 'sellers', 'shop_orders', 'order_reviews')
),
judged AS (
    SELECT *, CASE WHEN table_name IN ('products', 'sellers') AND n_missing > 0 THEN 'incomplete'
                   WHEN original < row_no AND table_name = 'order_reviews' THEN 'repeated_id'
                   WHEN original < row_no THEN 'duplicate'
                   WHEN table_name <> 'shop_orders' THEN NULL
                   WHEN texts[4] IS NULL THEN 'no_purchase_time'
                   WHEN row_no NOT IN (SELECT row_no FROM kept_orders) THEN 'bad_purchase_time' END AS reason
    FROM compared
)
SELECT table_name, row_no, reason, CASE WHEN reason IN ('duplicate', 'repeated_id') THEN original END AS first_row_no
FROM judged WHERE reason IS NOT NULL
