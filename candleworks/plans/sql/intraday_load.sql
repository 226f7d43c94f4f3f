WITH existing AS (SELECT * RENAME (event_datetime AS event_date) FROM minute_bars), batch AS (
    SELECT * EXCLUDE (delivery) RENAME (event_datetime AS event_date) FROM {{payload_bars}}
    WHERE aud_ins_dttm::DATE = DATE '2024-01-20'
)
SELECT * EXCLUDE (action) RENAME (event_date AS event_datetime) FROM {{merged_bars}}
