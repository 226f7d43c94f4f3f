SELECT run_date, n_responses, n_rejected, count(delivery) AS n_bars, min(event_date) AS first_date,
       max(event_date) AS last_date, sum(trading_volume)::BIGINT AS total_volume
FROM (
    SELECT run_date, count(*) AS n_responses, count(*) FILTER (outcome <> 'ok') AS n_rejected
    FROM {{classified_responses}} GROUP BY run_date
)
LEFT JOIN {{delivered_bars}} ON run_date = delivery.run_date
GROUP BY ALL
