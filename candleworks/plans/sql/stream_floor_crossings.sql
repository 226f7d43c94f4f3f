SELECT event_id, exchange_symbol, ts, price, min_price FROM {{usable_trades}} JOIN {{rules}} USING (exchange_symbol)
QUALIFY price <= min_price
    AND NOT lag(price <= min_price, 1, false) OVER (PARTITION BY exchange_symbol ORDER BY event_id)
