FROM staged_bars ANTI JOIN daily_bars USING (exchange_symbol, event_date)
