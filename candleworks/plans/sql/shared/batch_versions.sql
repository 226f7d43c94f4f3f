-- The distinct combinations of key and measures in `batch`, with their number per key.
SELECT *, count(*) OVER (PARTITION BY exchange_symbol, event_date) AS n_versions
FROM (SELECT DISTINCT * EXCLUDE (aud_ins_dttm) FROM batch WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL)
