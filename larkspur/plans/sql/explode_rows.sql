-- One row per element of each change event's rows, with its position and first value.
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, event_type, r.before AS before, r.after AS after,
       CASE WHEN r.after IS NOT NULL THEN r.after[1] ELSE r.before[1] END AS member_id
FROM (SELECT seq, event_type, unnest(rows) AS r, generate_subscripts(rows, 1) AS pos FROM change_events
      WHERE rows IS NOT NULL)
