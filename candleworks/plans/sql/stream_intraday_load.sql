SELECT * EXCLUDE (delivery) REPLACE (min(aud_ins_dttm) OVER same_key AS aud_ins_dttm)
FROM {{payload_bars}} WHERE event_datetime IS NOT NULL
WINDOW same_key AS (PARTITION BY exchange_symbol, event_datetime)
QUALIFY row_number() OVER (same_key ORDER BY delivery DESC) = 1
