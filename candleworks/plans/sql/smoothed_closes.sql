SELECT exchange_symbol, event_date, close_price,
       list_reduce(so_far, lambda ema, price: ema + 2 / 13 * (price - ema)) AS ema_12,
       list_reduce(so_far, lambda ema, price: ema + 2 / 27 * (price - ema)) AS ema_26
FROM (SELECT *, list(close_price) OVER (PARTITION BY exchange_symbol ORDER BY event_date) AS so_far FROM {{closes}})
