WITH purchases AS (
    SELECT customer_unique_id AS buyer, order_purchase_timestamp AS time,
           date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id)) AS cohort
    FROM latest_orders JOIN first_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT buyer) AS size FROM purchases GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, time)::INT AS months_since,
       count(*) AS n_orders, count(DISTINCT buyer) AS n_buyers, count(DISTINCT buyer) / max(size) AS share
FROM purchases JOIN sizes USING (cohort) GROUP BY ALL
