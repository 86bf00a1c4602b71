-- The replica of shop.member after its change events: one row per remaining copy.
WITH maps AS (SELECT seq, table_id, db_name, table_name FROM change_events WHERE event_type = 'TABLE_MAP'),
ev AS (
  SELECT r.* FROM change_events r
  WHERE r.event_type IN ('WRITE_ROWS', 'UPDATE_ROWS', 'DELETE_ROWS')
    AND (SELECT m.db_name || '.' || m.table_name FROM maps m WHERE m.table_id = r.table_id AND m.seq < r.seq
         ORDER BY m.seq DESC LIMIT 1) = 'shop.member'),
elems AS (SELECT seq, event_type, unnest(rows) AS r FROM ev WHERE rows IS NOT NULL),
ops AS (
  SELECT [member_id, shop_id, nick, phone_tail, level, points, balance, status, created_at, updated_at] AS image,
         -1 AS p, true AS ins FROM member_snapshot
  UNION ALL SELECT r.before, 2 * seq, false FROM elems WHERE event_type IN ('DELETE_ROWS', 'UPDATE_ROWS') AND r.before IS NOT NULL
  UNION ALL SELECT r.after, 2 * seq + 1, true FROM elems WHERE event_type IN ('WRITE_ROWS', 'UPDATE_ROWS') AND r.after IS NOT NULL),
last_del AS (SELECT image, max(p) AS d FROM ops WHERE NOT ins GROUP BY image)
SELECT o.image[1] AS member_id, o.image[2] AS shop_id, o.image[3] AS nick, o.image[4] AS phone_tail,
       o.image[5] AS level, o.image[6] AS points, o.image[7] AS balance, o.image[8] AS status,
       o.image[9] AS created_at, o.image[10] AS updated_at
FROM ops o LEFT JOIN last_del l ON o.image IS NOT DISTINCT FROM l.image
WHERE o.ins AND (l.d IS NULL OR o.p > l.d)
