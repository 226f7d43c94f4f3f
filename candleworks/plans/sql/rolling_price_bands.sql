SELECT exchange_symbol, event_date, close_price, list_avg(earlier) AS mean_close,
       if(list_min(earlier) = list_max(earlier), 0, list_stddev_samp(earlier)) AS sd_close,
       CASE WHEN sd_close = 0 THEN 'inside' WHEN close_price < mean_close - 2 * sd_close THEN 'below'
            WHEN close_price > mean_close + 2 * sd_close THEN 'above' ELSE 'inside' END AS band
FROM (
    SELECT *, list(close_price) OVER (
        PARTITION BY exchange_symbol ORDER BY event_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM {{closes}}
)
WHERE len(earlier) = 20
