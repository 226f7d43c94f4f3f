WITH batch AS (FROM staged_bars)
SELECT 'update' AS change_type, d.aud_ins_dttm, exchange_symbol, event_date,
       concat_ws(
           ',',
           if(d.trading_volume IS DISTINCT FROM s.trading_volume, 'trading_volume', NULL),
           if(d.volume_weighted_average_price IS DISTINCT FROM s.volume_weighted_average_price,
              'volume_weighted_average_price', NULL),
           if(d.open_price IS DISTINCT FROM s.open_price, 'open_price', NULL),
           if(d.close_price IS DISTINCT FROM s.close_price, 'close_price', NULL),
           if(d.highest_price IS DISTINCT FROM s.highest_price, 'highest_price', NULL),
           if(d.lowest_price IS DISTINCT FROM s.lowest_price, 'lowest_price', NULL),
           if(d.number_of_transactions IS DISTINCT FROM s.number_of_transactions, 'number_of_transactions', NULL)
       ) AS changed_measures,
       d.close_price AS old_close, s.close_price AS new_close,
       d.trading_volume AS old_volume, s.trading_volume AS new_volume
FROM daily_bars d JOIN {{batch_versions}} s USING (exchange_symbol, event_date)
WHERE n_versions = 1 AND changed_measures <> ''
UNION ALL
SELECT 'insert', aud_ins_dttm, exchange_symbol, event_date, NULL, NULL, close_price, NULL, trading_volume
FROM batch ANTI JOIN daily_bars USING (exchange_symbol, event_date)
