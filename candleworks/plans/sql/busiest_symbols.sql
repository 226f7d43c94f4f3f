SELECT ts::DATE AS event_date, exchange_symbol, count(*) AS est_rows,
       sum(count(*)) OVER (PARTITION BY event_date)::BIGINT AS day_rows
FROM trades WHERE exchange_symbol IS NOT NULL AND ts IS NOT NULL
GROUP BY event_date, exchange_symbol QUALIFY est_rows * 100 >= day_rows
