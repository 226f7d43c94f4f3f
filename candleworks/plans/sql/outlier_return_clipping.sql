WITH RECURSIVE passes AS (
    SELECT exchange_symbol, event_date, daily_return, 0 AS round_no, false AS removed, true AS go_on FROM {{returns}}
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY exchange_symbol)
    FROM (
        SELECT exchange_symbol, event_date, daily_return, round_no + 1,
               count(*) OVER own >= 20 AND stddev_samp(daily_return) OVER own >= 1e-12
               AND abs(daily_return - avg(daily_return) OVER own) > 3 * stddev_samp(daily_return) OVER own AS removed
        FROM passes p WHERE go_on AND NOT p.removed WINDOW own AS (PARTITION BY exchange_symbol)
    )
)
SELECT exchange_symbol, event_date, daily_return, round_no FROM passes WHERE removed
