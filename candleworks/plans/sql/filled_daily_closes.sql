WITH series AS (FROM {{closes}}), calendar AS (
    SELECT exchange_symbol,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM series GROUP BY exchange_symbol
)
SELECT c.exchange_symbol, c.event_date, s.close_price, s.event_date AS source_date,
       (c.event_date - s.event_date)::INT AS age_days
FROM calendar c ASOF JOIN series s ON c.exchange_symbol = s.exchange_symbol AND c.event_date >= s.event_date
