WITH charges AS (
    SELECT order_id, coalesce(sum(round(price * 100)), 0) + coalesce(sum(round(freight_value * 100)), 0) AS due,
           bool_or(price IS NULL OR freight_value IS NULL) AS has_gap
    FROM order_items_d WHERE order_id IS NOT NULL GROUP BY ALL
),
payments AS (
    SELECT order_id, coalesce(sum(round(payment_value * 100)), 0) AS paid, bool_or(payment_value IS NULL) AS has_gap
    FROM order_payments_d WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, coalesce(due, 0)::BIGINT AS due_cents, coalesce(paid, 0)::BIGINT AS paid_cents,
       CASE WHEN due IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN charges.has_gap OR payments.has_gap THEN 'incomplete'
            WHEN paid = due THEN 'match'
            WHEN paid > due THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM charges FULL JOIN payments USING (order_id)
