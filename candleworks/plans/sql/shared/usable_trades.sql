SELECT DISTINCT *, ts::DATE AS event_date FROM trades
WHERE exchange_symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND qty > 0
