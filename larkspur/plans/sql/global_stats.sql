-- Row count and greatest seq, and the same over an absent event type (0 and 0).
SELECT count(*) AS n_rows, coalesce(max(seq), 0) AS max_id,
       count(*) FILTER (WHERE event_type = 'NO_SUCH_TYPE') AS n_rows_empty,
       coalesce(max(seq) FILTER (WHERE event_type = 'NO_SUCH_TYPE'), 0) AS max_id_empty
FROM change_events
