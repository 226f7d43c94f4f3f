SELECT *, close_price / lag(close_price) OVER (PARTITION BY exchange_symbol ORDER BY event_date) - 1 AS daily_return
FROM {{closes}} QUALIFY daily_return IS NOT NULL
