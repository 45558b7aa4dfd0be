WITH RECURSIVE used AS (
    FROM (SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_state AS state, geolocation_city AS city
          FROM geolocation_n)
    WHERE COLUMNS(*) IS NOT NULL
),
spellings AS (SELECT state, city, count(*) AS n_rows FROM used GROUP BY ALL),
links AS (
    SELECT DISTINCT state, a.city AS other, b.city AS next
    FROM (SELECT DISTINCT * FROM used) a JOIN (SELECT DISTINCT * FROM used) b USING (zip_prefix, state)
),
reached(state, city, other) AS (
    SELECT state, city, city FROM spellings
    UNION
    SELECT state, city, next FROM reached JOIN links USING (state, other)
),
groups AS (
    SELECT reached.state, reached.city, count(*) AS group_size, first(other ORDER BY n_rows DESC, other) AS group_city
    FROM reached JOIN spellings ON spellings.state = reached.state AND spellings.city = other GROUP BY ALL
)
FROM spellings JOIN groups USING (state, city)
