-- The rows of `bars` with their rule and the status that they would alert with.
SELECT *, if(close_price >= max_price, 'Por encima del límite', 'Por debajo del límite') AS status
FROM bars JOIN {{rules}} USING (exchange_symbol)
WHERE NOT isnan(close_price)
