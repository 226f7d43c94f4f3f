WITH entries AS (
    SELECT config_id, unnest(stocks) AS stock, generate_subscripts(stocks, 1) AS text_pos
    FROM (SELECT config_id, json_extract(document, '$.stocks[*]') AS stocks FROM {{readable_configs}})
)
SELECT config_id, row_number() OVER (PARTITION BY config_id ORDER BY text_pos) AS list_pos,
       json_extract_string(stock, '$') AS ticker
FROM entries WHERE json_type(stock) = 'VARCHAR'
