-- Two product snapshots merged on barcode per column and per row.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY feed_dt DESC NULLS LAST,
             product_name DESC NULLS LAST, category_1 DESC NULLS LAST, category_2 DESC NULLS LAST) AS rn
           FROM product_feed WHERE feed_dt <= DATE '2015-12-31') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY feed_dt DESC NULLS LAST,
             product_name DESC NULLS LAST, category_1 DESC NULLS LAST, category_2 DESC NULLS LAST) AS rn
           FROM product_feed WHERE feed_dt BETWEEN DATE '2016-01-01' AND DATE '2016-06-30') WHERE rn = 1)
SELECT coalesce(a.barcode, b.barcode) AS barcode, a.barcode IS NOT NULL AS in_a, b.barcode IS NOT NULL AS in_b,
       coalesce(b.product_name, a.product_name) AS col_name, coalesce(b.category_1, a.category_1) AS col_category_1,
       CASE WHEN b.barcode IS NOT NULL THEN b.product_name ELSE a.product_name END AS row_name,
       CASE WHEN b.barcode IS NOT NULL THEN b.category_1 ELSE a.category_1 END AS row_category_1
FROM a FULL OUTER JOIN b ON a.barcode = b.barcode
