-- Monitoring records of the APMInfoDev logger whose event parses, flattened.
WITH a AS (
  SELECT "offset", ts, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END AS inner_text
  FROM monitor_messages),
b AS (
  SELECT *, CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.logger_name') END AS logger,
         CASE WHEN json_valid(inner_text) THEN json_extract_string(inner_text, '$.message') END AS e FROM a),
c AS (SELECT * FROM b WHERE logger = 'APMInfoDev' AND json_valid(e) AND json_type(e) = 'OBJECT')
SELECT "offset", ts, json_extract_string(e, '$.basicInfo.appID') AS app_id,
       json_extract_string(e, '$.basicInfo.appVersion') AS app_version, json_extract_string(e, '$.basicInfo.model') AS model,
       json_extract_string(e, '$.basicInfo.mobileOSVersion') AS mobile_os_version,
       json_extract_string(e, '$.basicInfo.mobileOS') AS mobile_os, json_extract_string(e, '$.eventInfo.name') AS event_name,
       json_extract_string(e, '$.eventInfo.type') AS event_type,
       json_transform(json_extract(e, '$.interfaceInfos'),
                      '[{"interfaceID":"BIGINT","state":"VARCHAR","timeDuration":"DOUBLE","name":"VARCHAR"}]') AS interfaces
FROM c
