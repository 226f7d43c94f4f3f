SELECT * REPLACE (min(aud_ins_dttm) OVER same_key AS aud_ins_dttm)
FROM daily_bars WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
WINDOW same_key AS (PARTITION BY exchange_symbol, event_date)
QUALIFY row_number() OVER (
    same_key ORDER BY trading_volume DESC, volume_weighted_average_price DESC, open_price DESC, close_price DESC,
                      highest_price DESC, lowest_price DESC, number_of_transactions DESC
) = 1
