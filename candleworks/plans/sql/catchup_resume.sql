-- Before a run, the table holds the history and the rows that earlier runs inserted.
WITH runs AS (SELECT range::DATE AS run_date FROM range(DATE '2024-01-17', DATE '2024-01-21', INTERVAL 1 DAY)),
delivered AS (
    SELECT * EXCLUDE (aud_ins_dttm, delivery) FROM {{delivered_bars}} JOIN runs ON run_date = delivery.run_date
), inserted AS (
    SELECT exchange_symbol, event_date, run_date FROM delivered ANTI JOIN daily_bars USING (exchange_symbol, event_date)
    QUALIFY event_date IS NULL OR run_date = min(run_date) OVER (PARTITION BY exchange_symbol, event_date)
), existing AS (
    SELECT run_date, exchange_symbol, event_date FROM runs, daily_bars
    UNION ALL
    SELECT r.run_date, exchange_symbol, event_date FROM runs r JOIN inserted i ON i.run_date < r.run_date
), agreed AS (
    SELECT run_date, exchange_symbol, event_date FROM (SELECT DISTINCT * FROM delivered)
    GROUP BY ALL HAVING count(*) = 1
), actions AS (
    SELECT run_date, 'updated' AS action FROM existing SEMI JOIN agreed USING (run_date, exchange_symbol, event_date)
    UNION ALL
    SELECT run_date, 'kept' FROM existing ANTI JOIN agreed USING (run_date, exchange_symbol, event_date)
    UNION ALL
    SELECT run_date, 'inserted' FROM inserted
)
SELECT run_date, 'success' AS status, count(*) FILTER (action = 'updated') AS n_updated,
       count(*) FILTER (action = 'inserted') AS n_inserted, count(*) FILTER (action = 'kept') AS n_kept
FROM runs LEFT JOIN actions USING (run_date) GROUP BY run_date
