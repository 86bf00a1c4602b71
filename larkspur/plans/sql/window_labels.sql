-- Per clean user and cut: the label window and whether the user bought in it.
WITH items AS ({clean_items}), c AS ({window_calendar}),
users AS (SELECT DISTINCT user_id FROM items)
SELECT u.user_id, c.ds_kind, c.anchor_dt, c.start_dt AS y_start, c.end_dt AS y_end,
       CAST(EXISTS (SELECT 1 FROM items i WHERE i.user_id = u.user_id AND i.pay_dt BETWEEN c.start_dt AND c.end_dt)
            AS INTEGER) AS label
FROM users u, c WHERE c."window" = 'label'
