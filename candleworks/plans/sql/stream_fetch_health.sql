SELECT run_date, count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'request_error') AS n_request_error, count(*) FILTER (n_bars = 0) AS n_empty
FROM {{classified_responses}} GROUP BY run_date
