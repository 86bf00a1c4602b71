-- Each order item with its event's latest type and name; blank or unknown ids give nulls.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY create_dt DESC NULLS LAST,
                                                event_name DESC NULLS LAST) AS rn FROM promotions) WHERE rn = 1
)
SELECT o.order_id, o.barcode, o.event_id, e.type_name, e.event_name
FROM order_items o LEFT JOIN ev e
  ON e.event_id = CASE WHEN o.event_id IN ('', 'NULL', 'null') THEN NULL ELSE o.event_id END
