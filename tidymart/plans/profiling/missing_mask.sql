SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NULL,
       list_sum([UNPACK((COLUMNS(*) IS NOT DISTINCT FROM NULL)::INT)])::INT AS n_missing
FROM shop_orders_n
