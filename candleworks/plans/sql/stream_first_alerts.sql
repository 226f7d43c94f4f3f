WITH bars AS (FROM {{delivered_bars}} WHERE event_date IS NOT NULL)
SELECT event_date, exchange_symbol, close_price, status, delivery.response_id
FROM {{bars_with_rules}} WHERE close_price <= min_price
QUALIFY row_number() OVER (PARTITION BY exchange_symbol, event_date ORDER BY delivery.response_id, delivery.bar_pos) = 1
