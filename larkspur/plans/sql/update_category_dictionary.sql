-- Category keywords of both columns, ids in (first feed date, text) order.
WITH k AS (
  SELECT kw AS dw_keyword, min(feed_dt) AS first_dt FROM (
    SELECT feed_dt, category_1 AS kw FROM product_feed UNION ALL SELECT feed_dt, category_2 FROM product_feed)
  WHERE kw IS NOT NULL GROUP BY kw)
SELECT row_number() OVER (ORDER BY first_dt, dw_keyword) AS dw_id, dw_keyword FROM k
