-- Discount flags and net amount per order item.
SELECT order_id, barcode, pay_dt, coupon_discount_amount = 0 AS is_coupon_discount,
       system_discount_amount = 0 AS is_system_discount,
       (coupon_discount_amount = 0) OR (system_discount_amount = 0) AS is_discount,
       quantity * price - system_discount_amount - coupon_discount_amount AS net
FROM order_items
