WITH judged AS (
    SELECT *, CASE WHEN is_overlong THEN 'overlong'
                   WHEN list_bool_or([NOT regexp_full_match(text, '[+-]?\d+') OR try_cast(text AS BIGINT) IS NULL
                                      FOR text IN fields[3:] IF text IS NOT NULL]) THEN 'bad_number'
                   ELSE 'loaded' END AS status
    FROM export_records WHERE table_name = 'products' AND header_ok
)
SELECT file_id, record_no, status, kept[1] AS product_id, kept[2] AS product_category_name,
       kept[3]::BIGINT AS product_name_length, kept[4]::BIGINT AS product_description_length,
       kept[5]::BIGINT AS product_photos_qty, kept[6]::BIGINT AS product_weight_g,
       kept[7]::BIGINT AS product_length_cm, kept[8]::BIGINT AS product_height_cm, kept[9]::BIGINT AS product_width_cm
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS kept FROM judged)
