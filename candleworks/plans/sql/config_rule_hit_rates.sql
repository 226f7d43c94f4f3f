SELECT config_id, exchange_symbol, count(event_date) AS n_dates, count(*) FILTER (close_price <= min_price) AS n_low,
       count(*) FILTER (close_price >= max_price) AS n_high,
       max(event_date) FILTER (close_price <= min_price) AS last_low_date
FROM {{configured_rules}} LEFT JOIN {{closes}} USING (exchange_symbol) GROUP BY ALL
