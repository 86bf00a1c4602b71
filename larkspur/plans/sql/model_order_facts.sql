-- Stamped items with product (inner) and three show-role (left) surrogate keys.
WITH f AS ({load_order_facts}), p AS ({upsert_product_dimension}), s AS ({upsert_show_dimension})
SELECT f.dw_dt, f.dw_ts, f.dw_src_id, p.dw_id AS product_dw_id, p.dw_src_id AS product_dw_src_id,
       s1.dw_id AS show_dw_id, s1.dw_src_id AS show_dw_src_id, s2.dw_id AS preview_show_dw_id,
       s2.dw_src_id AS preview_show_dw_src_id, s3.dw_id AS replay_show_dw_id, s3.dw_src_id AS replay_show_dw_src_id,
       f.pay_dt, f.user_id, f.order_id, f.quantity, f.price, f.warehouse_id, f.coupon_id, f.event_id AS event_dw_src_id,
       f.coupon_discount_amount, f.system_discount_amount, f.tax_amount, f.logistics_amount, f.p_dw_dt
FROM f JOIN p ON f.barcode = p.dw_src_id
LEFT JOIN s s1 ON f.show_id = s1.dw_src_id LEFT JOIN s s2 ON f.preview_show_id = s2.dw_src_id
LEFT JOIN s s3 ON f.replay_show_id = s3.dw_src_id
