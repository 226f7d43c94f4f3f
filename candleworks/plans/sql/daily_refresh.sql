WITH existing AS (FROM daily_bars), batch AS (
    SELECT * EXCLUDE (delivery) FROM {{delivered_bars}}
    WHERE delivery.run_date = DATE '2024-01-20' AND exchange_symbol IN (SELECT ticker FROM watchlist)
)
SELECT * EXCLUDE (action) FROM {{merged_bars}}
