-- A key keeps the rows of its first run, which take the measures of the last run that agreed about it.
WITH delivered AS (
    SELECT * EXCLUDE (delivery), delivery.run_date FROM {{delivered_bars}}
    WHERE delivery.run_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-20'
), existing AS (
    SELECT * EXCLUDE (run_date) FROM delivered
    QUALIFY event_date IS NULL OR run_date = min(run_date) OVER (PARTITION BY exchange_symbol, event_date)
), agreed_runs AS (
    FROM (SELECT DISTINCT * REPLACE (NULL::TIMESTAMP AS aud_ins_dttm) FROM delivered WHERE event_date IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY exchange_symbol, event_date, run_date) = 1
), batch AS (
    SELECT * EXCLUDE (run_date) FROM agreed_runs
    QUALIFY run_date = max(run_date) OVER (PARTITION BY exchange_symbol, event_date)
)
SELECT * EXCLUDE (action) FROM {{merged_bars}}
