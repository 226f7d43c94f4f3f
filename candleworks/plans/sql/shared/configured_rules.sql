WITH entries AS (
    SELECT config_id, unnest(json_keys(document, '$.thresholds')) AS exchange_symbol,
           unnest(json_extract(document, '$.thresholds.*')) AS limits,
           generate_subscripts(json_keys(document, '$.thresholds'), 1) AS text_pos
    FROM {{readable_configs}}
), distinct_keys AS (
    SELECT config_id, exchange_symbol, min(text_pos) AS text_pos, last(limits ORDER BY text_pos) AS limits
    FROM entries GROUP BY ALL
), typed AS (
    SELECT *, try_cast(json_extract(limits, '$.min')::VARCHAR AS DOUBLE) AS low,
           try_cast(json_extract(limits, '$.max')::VARCHAR AS DOUBLE) AS high
    FROM distinct_keys
)
SELECT config_id, row_number() OVER (PARTITION BY config_id ORDER BY text_pos) AS rule_pos, exchange_symbol,
       if(isfinite(low), low, NULL) AS min_price, if(isfinite(high), high, NULL) AS max_price,
       coalesce(listed, false) AS watched
FROM typed
LEFT JOIN (SELECT DISTINCT *, true AS listed FROM {{listed_stocks}}) USING (config_id, exchange_symbol)
