SELECT list_pos, run_mode, ticker, 'day' AS timespan, DATE '2024-01-12' AS from_date, to_date,
       concat('/v2/aggs/ticker/', ticker, '/range/1/day/', from_date, '/', to_date) AS path
FROM watchlist, (VALUES ('scheduled', DATE '2024-01-20'), ('manual', DATE '2024-01-19')) modes(run_mode, to_date)
WHERE ticker IS NOT NULL
