-- The price rules, with NaN as no limit.
SELECT * REPLACE (nullif(min_price, 'NaN'::DOUBLE) AS min_price, nullif(max_price, 'NaN'::DOUBLE) AS max_price)
FROM price_rules
