WITH existing AS (FROM daily_bars), batch AS (FROM staged_bars)
SELECT * EXCLUDE (action) FROM {{merged_bars}}
