WITH answers AS (FROM {{classified_responses}} WHERE run_date = DATE '2024-01-20')
SELECT list_pos, ticker, DATE '2024-01-12' AS from_date, DATE '2024-01-20' AS to_date,
       '/v2/aggs/ticker/' || ticker || '/range/1/day/2024-01-12/2024-01-20' AS path,
       (SELECT last(outcome ORDER BY response_id) FROM answers a WHERE a.ticker = w.ticker) AS last_outcome
FROM watchlist w
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM answers WHERE outcome = 'ok')
