-- The undisputed bars of `batch` rolled up to each of `timespans`.
SELECT timespan, exchange_symbol, date_trunc(timespan, event_date::TIMESTAMP) AS period_start, count(*) AS n_bars,
       sum(trading_volume)::BIGINT AS trading_volume,
       sum(volume_weighted_average_price * weight) / sum(weight) AS volume_weighted_average_price,
       first(open_price ORDER BY event_date) FILTER (isfinite(open_price)) AS open_price,
       last(close_price ORDER BY event_date) FILTER (isfinite(close_price)) AS close_price,
       max(highest_price) FILTER (isfinite(highest_price)) AS highest_price,
       min(lowest_price) FILTER (isfinite(lowest_price)) AS lowest_price,
       sum(number_of_transactions)::BIGINT AS number_of_transactions
FROM (
    SELECT *, if(trading_volume > 0 AND isfinite(volume_weighted_average_price), trading_volume, NULL) AS weight
    FROM {{batch_versions}}, timespans WHERE n_versions = 1
)
GROUP BY ALL
