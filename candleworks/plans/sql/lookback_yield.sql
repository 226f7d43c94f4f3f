WITH deliveries AS (
    SELECT run_date - event_date AS age_days, row_number() OVER by_run = 1 AS is_new,
           run_date = min(run_date) OVER (PARTITION BY exchange_symbol) AS is_initial,
           measures IS DISTINCT FROM lag(measures) OVER by_run AS differs,
           close_price IS DISTINCT FROM lag(close_price) OVER by_run AS close_differs
    FROM (
        SELECT *, struct_pack(trading_volume, *COLUMNS('_price$'), number_of_transactions) AS measures
        FROM {{last_bars_per_run}}
    )
    WINDOW by_run AS (PARTITION BY exchange_symbol, event_date ORDER BY run_date)
)
SELECT age_days::INTEGER AS age_days, count(*) AS n_delivered, count(*) FILTER (is_initial) AS n_initial,
       count(*) FILTER (is_new AND NOT is_initial) AS n_new,
       count(*) FILTER (differs AND NOT is_new) AS n_revised,
       count(*) FILTER (close_differs AND NOT is_new) AS n_close_revised
FROM deliveries GROUP BY ALL
