WITH counted AS (
    SELECT *, count(city) OVER (PARTITION BY zip_prefix, city) AS n_city,
           count(state) OVER (PARTITION BY zip_prefix, state) AS n_state
    FROM geolocation_n AS locations(row_no, zip_prefix, lat, lng, city, state) WHERE zip_prefix IS NOT NULL
),
usual AS (
    SELECT zip_prefix, count(*) AS n_rows, first(city ORDER BY n_city DESC, city) AS city,
           first(state ORDER BY n_state DESC, state) AS state
    FROM counted GROUP BY zip_prefix
)
SELECT zip_prefix, n_rows, coalesce(n_points, 0) AS n_points, lat, lng, city, state
FROM usual LEFT JOIN zip_medians USING (zip_prefix)
