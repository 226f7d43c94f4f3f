WITH series AS (FROM {{closes}}), falls AS (
    SELECT exchange_symbol, event_date AS fall_date,
           max(close_price) OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS peak,
           1 - close_price / peak AS depth
    FROM series
), troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY exchange_symbol ORDER BY depth DESC, fall_date) = 1
)
SELECT exchange_symbol, depth AS max_drawdown,
       min(event_date) FILTER (depth > 0 AND close_price = peak) AS peak_date,
       min(fall_date) FILTER (depth > 0) AS trough_date,
       min(event_date) FILTER (depth > 0 AND event_date > fall_date AND close_price >= peak) AS recovered_on
FROM troughs JOIN series USING (exchange_symbol) GROUP BY exchange_symbol, depth
