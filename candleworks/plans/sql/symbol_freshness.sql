SELECT ticker, count(DISTINCT event_date) AS n_dates, max(event_date) AS last_date,
       CASE WHEN last_date IS NULL THEN 'never' WHEN last_date = DATE '2024-01-16' THEN 'current'
            ELSE 'stale' END AS state,
       max(aud_ins_dttm::DATE - event_date)::INT AS max_lag_days,
       ticker IN (SELECT exchange_symbol FROM price_rules) AS has_rule
FROM watchlist LEFT JOIN daily_bars ON ticker = exchange_symbol AND event_date <= DATE '2024-01-16'
WHERE ticker IS NOT NULL GROUP BY ticker
