WITH counted AS (SELECT *, event_date AS period FROM {{usable_trades}})
SELECT * RENAME (period AS event_date) FROM {{trade_bars}}
