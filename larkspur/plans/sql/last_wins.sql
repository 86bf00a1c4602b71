-- Each barcode's latest feed row, values kept as they are.
SELECT barcode, product_name, category_1, category_2, feed_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY feed_dt DESC NULLS LAST, product_name DESC NULLS LAST,
                               category_1 DESC NULLS LAST, category_2 DESC NULLS LAST) AS rn FROM product_feed)
WHERE rn = 1
