-- The rows of `raw_bars`, whose provider keys are numbers, under the warehouse's names and types.
SELECT run_ts AS aud_ins_dttm, ticker AS exchange_symbol,
       epoch_ms(CASE WHEN t = floor(t) AND t BETWEEN -62135596800000 AND 253402300799999 THEN t END::BIGINT) AS moment,
       try_cast(round(v) AS BIGINT) AS trading_volume,
       if(isfinite(vw), vw, NULL) AS volume_weighted_average_price,
       if(isfinite(o), o, NULL) AS open_price,
       if(isfinite(c), c, NULL) AS close_price,
       if(isfinite(h), h, NULL) AS highest_price,
       if(isfinite(l), l, NULL) AS lowest_price,
       if(n = floor(n), try_cast(n AS BIGINT), NULL) AS number_of_transactions,
       delivery
FROM raw_bars
