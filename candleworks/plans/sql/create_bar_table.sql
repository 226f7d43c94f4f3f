SELECT event_date, count(*) AS n_rows, count(DISTINCT exchange_symbol) AS n_symbols,
       sum(trading_volume)::BIGINT AS total_volume, min(aud_ins_dttm) AS first_stored
FROM daily_bars GROUP BY event_date
