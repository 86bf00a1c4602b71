-- Every period in which a distinct member row was live, replayed from the snapshot and the change events.
WITH maps AS (SELECT seq, table_id, table_name FROM change_events WHERE event_type = 'TABLE_MAP'),
ev AS (
  SELECT r.* FROM change_events r
  WHERE r.event_type IN ('WRITE_ROWS', 'UPDATE_ROWS', 'DELETE_ROWS')
    AND (SELECT m.table_name FROM maps m WHERE m.table_id = r.table_id AND m.seq < r.seq
         ORDER BY m.seq DESC LIMIT 1) = 'member'),
elems AS (SELECT seq, ts, event_type, unnest(rows) AS r FROM ev WHERE rows IS NOT NULL),
ops AS (
  SELECT [member_id, shop_id, nick, phone_tail, level, points, balance, status, created_at, updated_at] AS image,
         -1 AS seq, NULL AS ts, true AS ins FROM member_snapshot
  UNION ALL SELECT r.before, seq, ts, false FROM elems WHERE event_type IN ('DELETE_ROWS', 'UPDATE_ROWS') AND r.before IS NOT NULL
  UNION ALL SELECT r.after, seq, ts, true FROM elems WHERE event_type IN ('WRITE_ROWS', 'UPDATE_ROWS') AND r.after IS NOT NULL),
states AS (SELECT image, seq, min(ts) AS ts, bool_or(ins) AS live FROM ops GROUP BY image, seq),
compared AS (SELECT *, coalesce(lag(live) OVER (PARTITION BY image ORDER BY seq), false) AS before FROM states),
turns AS (SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS valid_to FROM compared WHERE live <> before
          WINDOW w AS (PARTITION BY image ORDER BY seq))
SELECT image[1] AS member_id, image[2] AS shop_id, image[3] AS nick, image[4] AS phone_tail, image[5] AS level,
       image[6] AS points, image[7] AS balance, image[8] AS status, image[9] AS created_at, image[10] AS updated_at,
       nullif(seq, -1) AS from_seq, ts AS valid_from, to_seq, valid_to
FROM turns WHERE live
