-- Clean leaf items: required ids present, one row per leaf key, the greatest by (load_dt, quantity, price).
WITH present AS (
  SELECT * FROM order_items
  WHERE pay_dt IS NOT NULL
    AND user_id IS NOT NULL AND user_id NOT IN ('', 'NULL', 'null')
    AND order_id IS NOT NULL AND order_id NOT IN ('', 'NULL', 'null')
    AND barcode IS NOT NULL AND barcode NOT IN ('', 'NULL', 'null')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, pay_dt, barcode, order_id
                               ORDER BY load_dt DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
                                        -- remaining ties: the greatest by the other columns, in table order
                                        warehouse_id DESC NULLS LAST, show_id DESC NULLS LAST,
                                        preview_show_id DESC NULLS LAST, replay_show_id DESC NULLS LAST,
                                        coupon_id DESC NULLS LAST, event_id DESC NULLS LAST,
                                        coupon_discount_amount DESC NULLS LAST, system_discount_amount DESC NULLS LAST,
                                        tax_amount DESC NULLS LAST, logistics_amount DESC NULLS LAST) AS rn
  FROM present
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
