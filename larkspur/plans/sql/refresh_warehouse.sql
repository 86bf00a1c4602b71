-- Order facts with the ids that products and shows got in the load that first named them.
WITH f AS ({load_order_facts}),
p AS (SELECT barcode, row_number() OVER (ORDER BY min(feed_dt) > DATE '2016-03-31', min(feed_dt), barcode) AS dw_id
      FROM product_feed GROUP BY barcode),
s AS (SELECT show_id, row_number() OVER (ORDER BY min(begin_ts) >= TIMESTAMP '2016-04-01', show_id) AS dw_id FROM shows GROUP BY show_id)
SELECT f.pay_dt, f.user_id, f.order_id, f.barcode AS product_dw_src_id, f.quantity, f.price, p.dw_id AS product_dw_id,
       s1.dw_id AS show_dw_id, s2.dw_id AS preview_show_dw_id, s3.dw_id AS replay_show_dw_id, f.p_dw_dt
FROM f JOIN p ON f.barcode = p.barcode LEFT JOIN s s1 ON f.show_id = s1.show_id
LEFT JOIN s s2 ON f.preview_show_id = s2.show_id LEFT JOIN s s3 ON f.replay_show_id = s3.show_id
