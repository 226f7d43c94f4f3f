-- Each run's last delivery of a dated bar.
SELECT *, delivery.run_date FROM {{delivered_bars}} WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange_symbol, event_date, delivery.run_date ORDER BY delivery DESC) = 1
