WITH counted AS (
    SELECT *, date_trunc('minute', ts) AS period FROM {{usable_trades}} WHERE reported_ts <= ts + INTERVAL 10 MINUTE
)
SELECT * RENAME (period AS event_datetime) FROM {{trade_bars}}
