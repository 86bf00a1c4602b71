-- One row per feed row and category column, nulls kept.
SELECT barcode, feed_dt, 'category_1' AS col_name, category_1 AS value FROM product_feed
UNION ALL SELECT barcode, feed_dt, 'category_2', category_2 FROM product_feed
