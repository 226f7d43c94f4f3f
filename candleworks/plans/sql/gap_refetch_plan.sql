WITH calendar AS (
    SELECT exchange_symbol,
           unnest(generate_series(min(event_date), DATE '2024-01-16', INTERVAL 1 DAY))::DATE AS event_date
    FROM daily_bars WHERE exchange_symbol IN (SELECT ticker FROM watchlist) GROUP BY exchange_symbol
), expected AS (
    SELECT *, row_number() OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS day_no
    FROM calendar WHERE isodow(event_date) <= 5
), missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS stretch
    FROM expected ANTI JOIN daily_bars USING (exchange_symbol, event_date)
)
SELECT exchange_symbol AS ticker, min(event_date) AS from_date, max(event_date) AS to_date, count(*)::INT AS n_days,
       concat('/v2/aggs/ticker/', ticker, '/range/1/day/', from_date, '/', to_date) AS path
FROM missing GROUP BY exchange_symbol, stretch
