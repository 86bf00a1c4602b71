-- The product dimension with dictionary ids of both categories; rows without both are dropped.
WITH d AS ({upsert_product_dimension}), k AS ({update_category_dictionary})
SELECT d.dw_id, d.dw_src_id, d.dw_first_dt, d.dw_latest_dt, k1.dw_id AS category_1_dw_id,
       d.category_1 AS category_1_dw_src_id, k2.dw_id AS category_2_dw_id, d.category_2 AS category_2_dw_src_id,
       d.barcode, d.product_name
FROM d JOIN k k1 ON k1.dw_keyword = d.category_1 JOIN k k2 ON k2.dw_keyword = d.category_2
