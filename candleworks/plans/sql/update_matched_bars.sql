WITH existing AS (FROM daily_bars), batch AS (FROM staged_bars)
FROM {{merged_bars}} WHERE action <> 'inserted'
