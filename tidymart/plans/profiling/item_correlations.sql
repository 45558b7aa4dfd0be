WITH variables AS (
    SELECT row_no, price, freight_value, product_weight_g::DOUBLE AS product_weight_g,
           product_length_cm::DOUBLE AS product_length_cm, product_photos_qty::DOUBLE AS product_photos_qty,
           review_score::DOUBLE AS review_score
    FROM order_items_n LEFT JOIN first_products USING (product_id) LEFT JOIN order_scores USING (order_id)
),
names(name) AS (
    VALUES ('price'), ('freight_value'), ('product_weight_g'), ('product_length_cm'), ('product_photos_qty'),
           ('review_score')
),
observations AS (
    FROM variables UNPIVOT (
        value FOR name IN (price, freight_value, product_weight_g, product_length_cm, product_photos_qty, review_score)
    )
),
ranked AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, a.value) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, b.value) - 1) / 2 AS y_rank
    FROM observations a JOIN observations b ON a.row_no = b.row_no AND a.name < b.name
)
SELECT column_a, column_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN ranked USING (column_a, column_b) GROUP BY ALL
