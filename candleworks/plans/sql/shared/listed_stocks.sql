SELECT config_id, json_extract_string(stock, '$') AS exchange_symbol
FROM (SELECT config_id, unnest(json_extract(document, '$.stocks[*]')) AS stock FROM {{readable_configs}})
WHERE json_type(stock) = 'VARCHAR'
