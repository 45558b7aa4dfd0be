WITH points AS (
    FROM (SELECT row_no, geolocation_state AS state, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation_n)
    WHERE COLUMNS(*) IS NOT NULL
),
centers AS (
    SELECT state, median(lat) AS center_lat, median(lng) AS center_lng
    FROM (SELECT DISTINCT state, lat, lng FROM points) GROUP BY ALL
),
readings AS (
    SELECT *, unnest(['none', 'lat_sign', 'lng_sign', 'both_signs', 'swapped']) AS fault,
           unnest([lat, -lat, lat, -lat, lng]) AS new_lat, unnest([lng, lng, -lng, -lng, lat]) AS new_lng
    FROM points JOIN centers USING (state)
),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, greatest(0,
               pow(sin(radians(center_lat - new_lat) / 2), 2)
               + cos(radians(new_lat)) * cos(radians(center_lat)) * pow(sin(radians(center_lng - new_lng) / 2), 2)
           )))) AS km
    FROM readings
),
repairs AS (FROM measured WHERE km <= 1500 QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY km, fault) = 1)
SELECT row_no, stray.lat, stray.lng,
       coalesce(repairs.fault, if(stray.lat = 0 AND stray.lng = 0, 'zero', 'unexplained')) AS fault,
       repairs.new_lat AS repaired_lat, repairs.new_lng AS repaired_lng
FROM measured stray LEFT JOIN repairs USING (row_no) WHERE stray.fault = 'none' AND stray.km > 1500
