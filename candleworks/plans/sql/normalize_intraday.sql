SELECT * EXCLUDE (delivery) FROM {{payload_bars}}
