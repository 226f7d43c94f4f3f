WITH bars AS (
    SELECT exchange_symbol, event_date, true AS has_bar, max(trading_volume) AS volume,
           min(nullif(lowest_price, 'NaN')) AS low, max(nullif(highest_price, 'NaN')) AS high
    FROM daily_bars WHERE exchange_symbol IS NOT NULL GROUP BY exchange_symbol, event_date
)
SELECT exchange_symbol, event_date, sum(qty)::BIGINT AS traded_volume, max(volume) AS stored_volume,
       count(*) FILTER (price < low OR price > high) AS n_outside,
       CASE WHEN count(has_bar) = 0 THEN 'no_bar' WHEN traded_volume IS NULL THEN 'no_trades'
            WHEN traded_volume > stored_volume THEN 'volume_exceeded' WHEN n_outside > 0 THEN 'price_outside'
            ELSE 'ok' END AS verdict
FROM {{usable_trades}} FULL JOIN bars USING (exchange_symbol, event_date)
WHERE event_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-16' GROUP BY exchange_symbol, event_date
