-- The stored and the staged bars as a warehouse can hold them.
SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume,
       CASE WHEN isfinite(COLUMNS('_price$')) THEN COLUMNS('_price$') END, number_of_transactions, staged
FROM (SELECT *, false AS staged FROM daily_bars UNION ALL SELECT *, true FROM staged_bars)
WHERE exchange_symbol IS NULL OR strlen(exchange_symbol) <= 256
