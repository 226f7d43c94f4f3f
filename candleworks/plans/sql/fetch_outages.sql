WITH runs AS (
    SELECT ticker, run_date, count(*) FILTER (outcome = 'ok') AS n_good,
           count(*) FILTER (http_status = 429) AS n_limited
    FROM (
        SELECT DISTINCT ticker, range::DATE AS run_date
        FROM bar_responses, range(DATE '2024-01-01', DATE '2024-01-21', INTERVAL 1 DAY)
    )
    LEFT JOIN {{classified_responses}} USING (ticker, run_date) GROUP BY ALL
), missed AS (
    SELECT *, run_date - row_number() OVER (PARTITION BY ticker ORDER BY run_date)::INT AS stretch
    FROM runs WHERE n_good = 0
)
SELECT ticker, min(run_date) AS first_run, max(run_date) AS last_run, count(*)::INT AS n_runs,
       sum(n_limited)::BIGINT AS n_rate_limited, greatest(n_runs - 8, 0) AS n_dates_lost,
       last_run = DATE '2024-01-20' AS ongoing
FROM missed GROUP BY ticker, stretch
