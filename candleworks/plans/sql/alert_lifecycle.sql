SELECT exchange_symbol, event_date, min(run_date) FILTER (low) AS first_run, max(run_date) FILTER (low) AS last_run,
       count(*) FILTER (low) AS n_runs, first(close_price ORDER BY run_date) FILTER (low) AS first_close,
       last(close_price ORDER BY run_date) AS latest_close, NOT last(low ORDER BY run_date) AS withdrawn
FROM (
    SELECT *, coalesce(close_price <= min_price, false) AS low
    FROM {{last_bars_per_run}} JOIN {{rules}} USING (exchange_symbol)
)
GROUP BY exchange_symbol, event_date HAVING n_runs > 0
