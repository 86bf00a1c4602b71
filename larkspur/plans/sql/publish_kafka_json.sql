-- One record per promotion: event_id and the row as compact JSON, null fields omitted.
SELECT event_id AS key,
       '{' || concat_ws(',', CASE WHEN event_id IS NOT NULL THEN '"event_id":' || to_json(event_id) END,
                        CASE WHEN type_name IS NOT NULL THEN '"type_name":' || to_json(type_name) END,
                        CASE WHEN event_name IS NOT NULL THEN '"event_name":' || to_json(event_name) END,
                        CASE WHEN create_dt IS NOT NULL THEN '"create_dt":"' || strftime(create_dt, '%Y-%m-%d') || '"' END)
       || '}' AS value
FROM promotions
