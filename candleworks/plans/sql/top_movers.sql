SELECT event_date, if(daily_return > 0, 'up', 'down') AS side,
       row_number() OVER (PARTITION BY event_date, side ORDER BY abs(daily_return) DESC, exchange_symbol)::INT AS place,
       exchange_symbol, close_price, daily_return
FROM {{returns}} WHERE daily_return <> 0 QUALIFY place <= 10
