SELECT DISTINCT ticker, ranges.*, concat('/v2/aggs/ticker/', ticker, '/range/1/day/', from_date, '/', to_date) AS path
FROM watchlist, (
    VALUES (1, DATE '2023-12-24', DATE '2024-01-01'), (2, DATE '2024-01-02', DATE '2024-01-10'),
           (3, DATE '2024-01-11', DATE '2024-01-19'), (4, DATE '2024-01-20', DATE '2024-01-20')
) ranges(range_no, from_date, to_date)
WHERE ticker IS NOT NULL
