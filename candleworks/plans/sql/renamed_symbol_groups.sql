WITH RECURSIVE bars AS (
    SELECT DISTINCT exchange_symbol, event_date, trading_volume, open_price, close_price, highest_price, lowest_price
    FROM daily_bars WHERE trading_volume > 0 AND isfinite(COLUMNS('^(open|close|highest|lowest)_price'))
), links AS (
    SELECT a.exchange_symbol AS one, b.exchange_symbol AS other
    FROM bars a JOIN bars b USING (event_date, trading_volume, open_price, close_price, highest_price, lowest_price)
    WHERE a.exchange_symbol <> b.exchange_symbol GROUP BY ALL HAVING count(DISTINCT event_date) >= 3
), reached AS (
    FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT one AS exchange_symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY one
