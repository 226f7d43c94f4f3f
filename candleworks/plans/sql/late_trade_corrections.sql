WITH counted AS (SELECT *, event_date AS period, reported_ts::DATE > event_date AS late FROM {{usable_trades}})
SELECT * RENAME (period AS event_date)
FROM (
    SELECT exchange_symbol, period, count(*) FILTER (late) AS n_late, sum(qty) FILTER (NOT late)::BIGINT AS old_volume,
           last(price ORDER BY ts, event_id) FILTER (NOT late) AS old_close
    FROM counted GROUP BY ALL HAVING n_late > 0
)
JOIN {{trade_bars}} USING (exchange_symbol, period)
