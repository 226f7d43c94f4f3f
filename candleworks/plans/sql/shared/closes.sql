SELECT exchange_symbol, event_date, max(close_price) AS close_price,
       row_number() OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS entry_no
FROM daily_bars
WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
GROUP BY exchange_symbol, event_date
