WITH rules AS (FROM {{configured_rules}}), stocks AS (FROM {{listed_stocks}})
SELECT config_id, 'unreadable' AS finding, NULL::VARCHAR AS exchange_symbol
FROM watch_configs ANTI JOIN {{readable_configs}} USING (config_id)
UNION ALL
SELECT config_id, 'repeated_stock', exchange_symbol FROM stocks GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT DISTINCT config_id, 'stock_without_rule', exchange_symbol
FROM stocks ANTI JOIN rules USING (config_id, exchange_symbol)
UNION ALL
SELECT config_id, 'rule_without_stock', exchange_symbol FROM rules WHERE NOT watched
UNION ALL
SELECT config_id, 'missing_limit', exchange_symbol FROM rules WHERE min_price IS NULL OR max_price IS NULL
UNION ALL
SELECT config_id, 'swapped_limits', exchange_symbol FROM rules WHERE min_price >= max_price
