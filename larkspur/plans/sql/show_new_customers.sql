-- Per show: customers whose first day had an item of it, and what they did in the 90 days after.
WITH items AS ({clean_items}),
dated AS (SELECT *, quantity * price AS revenue, pay_dt - min(pay_dt) OVER (PARTITION BY user_id) AS after FROM items),
arrived AS (
  SELECT user_id, show_id, sum(revenue) AS first_revenue FROM dated
  WHERE after = 0 AND show_id IS NOT NULL AND show_id NOT IN ('', 'NULL', 'null') GROUP BY ALL
),
later AS (SELECT user_id, sum(revenue) AS later_revenue, true AS back FROM dated WHERE after BETWEEN 1 AND 90 GROUP BY user_id)
SELECT s.show_id, count(a.user_id) AS new_customers, coalesce(sum(a.first_revenue), 0) AS first_revenue,
       count(l.back) AS returned, coalesce(sum(l.later_revenue), 0) AS later_revenue,
       CASE WHEN count(a.user_id) > 0 THEN count(l.back) / count(a.user_id) END AS return_rate
FROM (SELECT DISTINCT show_id FROM shows) s LEFT JOIN arrived a USING (show_id) LEFT JOIN later l USING (user_id)
GROUP BY s.show_id
