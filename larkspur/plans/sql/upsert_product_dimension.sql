-- Product dimension after replaying every feed: first/latest feed dates, latest non-null attributes,
-- ids in (first feed date, barcode) order.
WITH per_feed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY barcode, feed_dt ORDER BY product_name DESC NULLS LAST,
                 category_1 DESC NULLS LAST, category_2 DESC NULLS LAST) AS rn FROM product_feed) WHERE rn = 1),
agg AS (
  SELECT barcode, min(feed_dt) AS first_dt, max(feed_dt) AS latest_dt,
         arg_max(product_name, feed_dt) FILTER (WHERE product_name IS NOT NULL) AS product_name,
         arg_max(category_1, feed_dt) FILTER (WHERE category_1 IS NOT NULL) AS category_1,
         arg_max(category_2, feed_dt) FILTER (WHERE category_2 IS NOT NULL) AS category_2
  FROM per_feed GROUP BY barcode)
SELECT row_number() OVER (ORDER BY first_dt, barcode) AS dw_id, barcode AS dw_src_id, first_dt AS dw_first_dt,
       latest_dt AS dw_latest_dt, barcode, product_name, category_1, category_2
FROM agg
