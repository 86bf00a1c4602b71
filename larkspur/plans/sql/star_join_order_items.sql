-- One wide row per model order fact: product, three show names and the latest event.
WITH m AS ({model_order_facts}), p AS ({model_product_table}), s AS ({upsert_show_dimension}),
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY create_dt DESC NULLS LAST,
                      event_name DESC NULLS LAST) AS rn FROM promotions) WHERE rn = 1)
SELECT m.order_id, m.user_id, m.pay_dt, m.product_dw_src_id AS barcode, p.product_name, p.category_1_dw_id,
       p.category_2_dw_id, s1.show_name, s2.show_name AS preview_show_name, s3.show_name AS replay_show_name,
       ev.type_name AS event_type_name, ev.event_name, m.quantity, m.price, m.coupon_id, m.coupon_discount_amount,
       m.system_discount_amount, m.tax_amount, m.logistics_amount
FROM m LEFT JOIN p ON m.product_dw_id = p.dw_id
LEFT JOIN s s1 ON m.show_dw_id = s1.dw_id LEFT JOIN s s2 ON m.preview_show_dw_id = s2.dw_id
LEFT JOIN s s3 ON m.replay_show_dw_id = s3.dw_id LEFT JOIN ev ON m.event_dw_src_id = ev.event_id
