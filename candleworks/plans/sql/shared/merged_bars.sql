-- `batch` merged into `existing`, with the action behind each row.
WITH agreed AS (SELECT * EXCLUDE (n_versions) FROM {{batch_versions}} WHERE n_versions = 1)
SELECT e.aud_ins_dttm, a.*, 'updated' AS action
FROM existing e JOIN agreed a ON e.exchange_symbol = a.exchange_symbol AND e.event_date = a.event_date
UNION ALL
SELECT *, 'kept' FROM existing ANTI JOIN agreed USING (exchange_symbol, event_date)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN existing USING (exchange_symbol, event_date)
