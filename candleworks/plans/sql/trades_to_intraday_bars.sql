WITH counted AS (
    SELECT *, struct_pack(timespan, start := date_trunc(timespan, ts)) AS period
    FROM {{usable_trades}}, (VALUES ('minute'), ('hour')) timespans(timespan)
)
SELECT period.timespan, exchange_symbol, period.start AS event_datetime, * EXCLUDE (exchange_symbol, period)
FROM {{trade_bars}}
