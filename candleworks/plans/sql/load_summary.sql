WITH existing AS (FROM daily_bars), batch AS (FROM staged_bars)
SELECT event_date, count(*) FILTER (action = 'updated') AS n_updated,
       count(*) FILTER (action = 'inserted') AS n_inserted, count(*) FILTER (action = 'kept') AS n_kept,
       count(*) FILTER (action = 'kept' AND n_versions > 1) AS n_conflicts
FROM {{merged_bars}}
LEFT JOIN (SELECT DISTINCT exchange_symbol, event_date, n_versions FROM {{batch_versions}})
    USING (exchange_symbol, event_date)
GROUP BY event_date
