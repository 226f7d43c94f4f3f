-- One bar per symbol and `period` of the trades in `counted`.
SELECT exchange_symbol, period, sum(qty)::BIGINT AS trading_volume,
       sum(price * qty) / sum(qty) AS volume_weighted_average_price,
       first(price ORDER BY ts, event_id) AS open_price, last(price ORDER BY ts, event_id) AS close_price,
       max(price) AS highest_price, min(price) AS lowest_price, count(*) AS number_of_transactions
FROM counted GROUP BY ALL
