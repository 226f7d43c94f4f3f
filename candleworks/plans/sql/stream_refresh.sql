SELECT * EXCLUDE (delivery) REPLACE (min(aud_ins_dttm) OVER same_key AS aud_ins_dttm)
FROM {{delivered_bars}} WHERE event_date IS NOT NULL
WINDOW same_key AS (PARTITION BY exchange_symbol, event_date)
QUALIFY row_number() OVER (same_key ORDER BY delivery DESC) = 1
