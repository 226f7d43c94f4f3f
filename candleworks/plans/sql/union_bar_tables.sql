SELECT source_table, aud_ins_dttm, exchange_symbol, event_date, event_datetime,
       * EXCLUDE (source_table, aud_ins_dttm, exchange_symbol, event_date, event_datetime)
FROM (
    SELECT 'daily_bars' AS source_table, * FROM daily_bars
    UNION ALL BY NAME SELECT 'staged_bars' AS source_table, * FROM staged_bars
    UNION ALL BY NAME SELECT 'minute_bars' AS source_table, * FROM minute_bars
)
