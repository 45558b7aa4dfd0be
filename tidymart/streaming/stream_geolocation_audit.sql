SELECT texts[5] AS geolocation_state, count(*) AS n_rows, sum(n_missing)::BIGINT AS n_missing,
       count(*) - count(DISTINCT texts) AS n_duplicates
FROM records WHERE table_name = 'geolocation' GROUP BY ALL
