WITH bars AS (
    FROM {{delivered_bars}}
    WHERE delivery.run_date = DATE '2024-01-20' AND exchange_symbol IN (SELECT ticker FROM watchlist)
)
SELECT row_number() OVER (ORDER BY rule_pos, delivery) AS alert_no, event_date, exchange_symbol, close_price, status
FROM {{bars_with_rules}} WHERE close_price <= min_price
