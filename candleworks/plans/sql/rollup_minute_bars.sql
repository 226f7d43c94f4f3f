WITH batch AS (SELECT * RENAME (event_datetime AS event_date) FROM minute_bars),
timespans(timespan) AS (VALUES ('hour'), ('day'))
FROM {{rolled_up_bars}}
