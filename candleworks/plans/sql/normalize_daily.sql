SELECT * EXCLUDE (delivery) FROM {{delivered_bars}}
