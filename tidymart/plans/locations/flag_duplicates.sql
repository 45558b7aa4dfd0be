SELECT row_no, row_no > min(row_no) OVER equal AS is_duplicate, min(row_no) OVER equal AS first_row_no
FROM geolocation_n
WINDOW equal AS (
    PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
)
