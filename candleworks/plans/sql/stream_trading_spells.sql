WITH marked AS (
    SELECT *, ts > lag(ts, 1, ts) OVER (PARTITION BY exchange_symbol ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM {{usable_trades}}
)
SELECT exchange_symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_trades,
       sum(qty)::BIGINT AS trading_volume
FROM (SELECT *, count_if(after_pause) OVER (PARTITION BY exchange_symbol ORDER BY ts) AS spell FROM marked)
GROUP BY exchange_symbol, spell
