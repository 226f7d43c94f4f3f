WITH series AS (FROM {{closes}}), signals AS (
    SELECT r.rule_pos, s.close_price, later.close_price AS later_close, later.close_price / s.close_price - 1 AS result
    FROM {{rules}} r
    JOIN series s ON s.exchange_symbol = r.exchange_symbol
    JOIN series earlier ON earlier.exchange_symbol = s.exchange_symbol AND earlier.entry_no = s.entry_no - 1
    LEFT JOIN series later ON later.exchange_symbol = s.exchange_symbol AND later.entry_no = s.entry_no + 5
    WHERE s.close_price <= r.min_price AND earlier.close_price > r.min_price
)
SELECT rule_pos, exchange_symbol, count(close_price) AS n_signals, count(result) AS n_scored,
       count(*) FILTER (later_close < close_price) AS n_fell, min(result) AS worst_result, max(result) AS best_result,
       avg(1 + result) AS mean_growth
FROM price_rules LEFT JOIN signals USING (rule_pos) GROUP BY ALL
