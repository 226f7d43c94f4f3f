SELECT * EXCLUDE (prices), concat_ws(
    ',',
    if(exchange_symbol IS NULL OR event_date IS NULL, 'null_key', NULL),
    if(count(exchange_symbol || event_date) OVER (PARTITION BY exchange_symbol, event_date) > 1, 'repeated_key', NULL),
    if(isodow(event_date) > 5, 'weekend', NULL),
    if(len([x FOR x IN prices || [trading_volume, number_of_transactions] IF isfinite(x)]) < 7,
       'missing_measure', NULL),
    if(len([x FOR x IN prices IF x <= 0]) > 0, 'bad_price', NULL),
    if(trading_volume < 0 OR number_of_transactions < 0, 'negative_count', NULL),
    if(highest_price < nullif(lowest_price, 'NaN'), 'high_below_low', NULL),
    if(len([x FOR x IN [open_price, close_price]
              IF NOT isnan(x) AND (x > highest_price OR x < nullif(lowest_price, 'NaN'))]) > 0, 'outside_range', NULL)
) AS faults
FROM (SELECT *, list_value(*COLUMNS('_price$')) AS prices FROM daily_bars)
QUALIFY faults <> ''
