-- Order items projected by position and name, with a constant and three column groups.
SELECT order_id AS id, pay_dt AS dt, 'stg.order_items' AS src, {'user_id': user_id, 'barcode': barcode} AS key,
       {'load_dt': load_dt} AS audit,
       {'coupon_discount_amount': coupon_discount_amount, 'system_discount_amount': system_discount_amount,
        'tax_amount': tax_amount, 'logistics_amount': logistics_amount} AS amounts
FROM order_items
