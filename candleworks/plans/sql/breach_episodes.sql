WITH entries AS (
    SELECT *, lead(event_date) OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS next_date FROM {{closes}}
), lows AS (
    SELECT *, entry_no - row_number() OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS episode
    FROM entries JOIN {{rules}} USING (exchange_symbol) WHERE close_price <= min_price
)
SELECT exchange_symbol, min(event_date) AS start_date, max(event_date) AS end_date, count(*) AS n_dates,
       min(close_price) AS lowest_close, first(event_date ORDER BY close_price, event_date) AS lowest_date,
       last(next_date ORDER BY event_date) AS recovered_on
FROM lows GROUP BY exchange_symbol, episode
