-- Rows of warehouse WH01 with a barcode ending in 7, paid in 2016-Q1, with a quantity.
SELECT order_id, barcode, pay_dt, quantity FROM order_items
WHERE warehouse_id = 'WH01' AND suffix(barcode, '7') AND pay_dt BETWEEN DATE '2016-01-01' AND DATE '2016-03-31'
  AND quantity IS NOT NULL
