-- Per day and interface: calls, successes and total duration.
WITH e AS ({stream_unwrap_monitor_events}), c AS (SELECT CAST(ts AS DATE) AS dt, unnest(interfaces) AS i FROM e)
SELECT dt, i.interfaceID AS interface_id, count(*) AS total_num, count(*) FILTER (WHERE i.state = 'success') AS success_num,
       coalesce(sum(i.timeDuration), 0.0) AS total_ts
FROM c GROUP BY ALL
