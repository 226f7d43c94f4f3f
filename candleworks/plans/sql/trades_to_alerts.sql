WITH bars AS (
    SELECT exchange_symbol, event_date, last(price ORDER BY ts, event_id) AS close_price
    FROM {{usable_trades}} WHERE event_date BETWEEN DATE '2024-01-12' AND DATE '2024-01-20' GROUP BY ALL
)
SELECT event_date, exchange_symbol, close_price, status FROM {{bars_with_rules}} WHERE close_price <= min_price
