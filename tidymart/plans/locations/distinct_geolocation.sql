SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS n_copies FROM geolocation_n GROUP BY ALL
