SELECT * FROM (SELECT config_id, CASE WHEN json_valid(config_json) THEN config_json END AS document FROM watch_configs)
WHERE json_type(document) = 'OBJECT'
