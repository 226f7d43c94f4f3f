WITH batch AS (FROM daily_bars), timespans(timespan) AS (VALUES ('week'), ('month'), ('quarter'), ('year'))
SELECT * REPLACE (period_start::DATE AS period_start) FROM {{rolled_up_bars}}
