SELECT event_id, t.exchange_symbol, ts, price, c.event_date AS reference_date, c.close_price AS reference_close,
       price / c.close_price AS price_ratio
FROM {{usable_trades}} t ASOF JOIN {{closes}} c ON t.exchange_symbol = c.exchange_symbol AND t.event_date > c.event_date
WHERE t.event_date - c.event_date <= 8 AND (price_ratio > 1.25 OR price_ratio < 0.75)
