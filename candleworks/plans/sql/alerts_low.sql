WITH bars AS (FROM daily_bars)
SELECT rule_pos, event_date, exchange_symbol, close_price, status
FROM {{bars_with_rules}} WHERE close_price <= min_price
