-- The member snapshot after replaying its change events: per distinct image, the inserts after its
-- last delete, plus its snapshot copies when it was never deleted.
WITH maps AS (SELECT seq, table_id, table_name FROM change_events WHERE event_type = 'TABLE_MAP'),
ev AS (
  SELECT r.* FROM change_events r
  WHERE r.event_type IN ('WRITE_ROWS', 'UPDATE_ROWS', 'DELETE_ROWS')
    AND (SELECT m.table_name FROM maps m WHERE m.table_id = r.table_id AND m.seq < r.seq
         ORDER BY m.seq DESC LIMIT 1) = 'member'),
elems AS (SELECT seq, event_type, unnest(rows) AS r FROM ev WHERE rows IS NOT NULL),
ops AS (
  SELECT [member_id, shop_id, nick, phone_tail, level, points, balance, status, created_at, updated_at] AS image,
         -1 AS p, true AS ins FROM member_snapshot
  UNION ALL SELECT r.before, 2 * seq, false FROM elems WHERE event_type IN ('DELETE_ROWS', 'UPDATE_ROWS') AND r.before IS NOT NULL
  UNION ALL SELECT r.after, 2 * seq + 1, true FROM elems WHERE event_type IN ('WRITE_ROWS', 'UPDATE_ROWS') AND r.after IS NOT NULL),
last_del AS (SELECT image, max(p) AS d FROM ops WHERE NOT ins GROUP BY image),
live AS (
  SELECT o.image FROM ops o LEFT JOIN last_del l ON o.image IS NOT DISTINCT FROM l.image
  WHERE o.ins AND (l.d IS NULL OR o.p > l.d))
SELECT image[1] AS member_id, image[2] AS shop_id, image[3] AS nick, image[4] AS phone_tail, image[5] AS level,
       image[6] AS points, image[7] AS balance, image[8] AS status, image[9] AS created_at, image[10] AS updated_at,
       count(*) AS copies
FROM live GROUP BY image
