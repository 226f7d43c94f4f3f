SELECT exchange_symbol, count(*) AS n_returns,
       if(least(count(DISTINCT own), count(DISTINCT market)) > 1, regr_slope(own, market), NULL) AS beta,
       if(least(count(DISTINCT own), count(DISTINCT market)) > 1, corr(own, market), NULL) AS correlation
FROM (SELECT *, daily_return AS own, median(daily_return) OVER (PARTITION BY event_date) AS market FROM {{returns}})
GROUP BY exchange_symbol HAVING n_returns >= 20
