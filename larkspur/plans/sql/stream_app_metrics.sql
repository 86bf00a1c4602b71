-- Running day, app and interface counters after each monitoring message, in offset order.
WITH ev AS ({stream_unwrap_monitor_events}),
m AS (SELECT "offset", CAST(ts AS DATE) AS dt, app_id, coalesce(len(interfaces), 0) AS n_if, interfaces FROM ev),
e AS (SELECT "offset", dt, CAST(generate_subscripts(interfaces, 1) AS INTEGER) AS pos,
             CAST(unnest(interfaces).interfaceID AS VARCHAR) AS id FROM m WHERE interfaces IS NOT NULL),
app AS (
  SELECT "offset", 0 AS pos, dt, 'app' AS type, app_id AS id,
         count(*) OVER (PARTITION BY dt ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS allKindNum,
         count(*) OVER (PARTITION BY dt, app_id ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS totalNum
  FROM m),
tot AS (SELECT "offset", sum(n_if) OVER (PARTITION BY dt ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS allKindNum FROM m),
itf AS (
  SELECT e."offset", e.pos, e.dt, 'interface' AS type, e.id, t.allKindNum,
         count(*) OVER (PARTITION BY e.dt, e.id ORDER BY e."offset" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS totalNum
  FROM e JOIN tot t ON t."offset" = e."offset")
SELECT "offset", CAST(pos AS INTEGER) AS pos, dt, type, id, allKindNum, 400 AS totalTs, totalNum, totalNum AS successNum
FROM app UNION ALL SELECT "offset", pos, dt, type, id, allKindNum, 400, totalNum, totalNum FROM itf
