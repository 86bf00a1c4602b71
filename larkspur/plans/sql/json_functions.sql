-- Fields of the monitoring records' JSON, two levels down, and a compact JSON of two of them.
WITH a AS (
  SELECT "offset", CASE WHEN json_valid(value) THEN json_extract_string(value, '$.host') END AS host,
         CASE WHEN json_valid(value) THEN CAST(json_extract(value, '$.payload') AS VARCHAR) END AS payload,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END AS inner_text
  FROM monitor_messages),
b AS (
  SELECT *, CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.logger_name') END AS logger,
         CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.message') END AS event_text FROM a),
c AS (SELECT *, CASE WHEN json_valid(event_text) THEN json_extract_string(event_text, '$.basicInfo.appID') END AS app_id
      FROM b)
SELECT "offset", host, payload, logger, app_id,
       '{' || concat_ws(',', CASE WHEN logger IS NOT NULL THEN '"logger":' || to_json(logger) END,
                        CASE WHEN app_id IS NOT NULL THEN '"app_id":' || to_json(app_id) END) || '}' AS printed
FROM c
