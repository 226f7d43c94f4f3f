WITH RECURSIVE series AS (FROM {{closes}}), steps AS (
    SELECT *, event_date AS peak_date, close_price AS peak_close, false AS hit FROM series WHERE entry_no = 1
    UNION ALL
    SELECT s.*, if(p.hit OR p.close_price > p.peak_close, p.event_date, p.peak_date),
           if(p.hit OR p.close_price > p.peak_close, p.close_price, p.peak_close) AS peak,
           s.close_price <= 0.9::DOUBLE * peak
    FROM steps p JOIN series s ON s.exchange_symbol = p.exchange_symbol AND s.entry_no = p.entry_no + 1
)
SELECT exchange_symbol, event_date,
       row_number() OVER (PARTITION BY exchange_symbol ORDER BY event_date)::INT AS alert_no,
       close_price, peak_date, peak_close
FROM steps WHERE hit
