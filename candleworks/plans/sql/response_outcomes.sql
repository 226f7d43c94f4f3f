SELECT response_id, ticker, run_date, outcome, n_bars FROM {{classified_responses}}
