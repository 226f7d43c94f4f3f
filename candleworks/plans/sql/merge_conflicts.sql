WITH batch AS (FROM staged_bars), counted AS (
    SELECT exchange_symbol, event_date, n_staged, n_versions, coalesce(n_rows, 0) AS n_stored
    FROM (SELECT exchange_symbol, event_date, count(*) AS n_staged FROM batch GROUP BY ALL HAVING n_staged > 1)
    JOIN (SELECT DISTINCT exchange_symbol, event_date, n_versions FROM {{batch_versions}})
        USING (exchange_symbol, event_date)
    LEFT JOIN (SELECT exchange_symbol, event_date, count(*) AS n_rows FROM daily_bars GROUP BY ALL)
        USING (exchange_symbol, event_date)
)
SELECT *, CASE WHEN n_stored = 0 THEN 'duplicate_insert' WHEN n_versions > 1 THEN 'ambiguous_update'
               ELSE 'harmless' END AS verdict
FROM counted
