"""Default dates for the built-in queries."""

from datetime import date

FIRST_RUN = date(2024, 1, 1)
LATEST_RUN = date(2024, 1, 20)
# The last run loaded into the stored history.
LAST_LOADED_RUN = date(2024, 1, 16)
# The last run in the first of two batches of landed files.
FIRST_DELIVERY_END = date(2024, 1, 10)
FIRST_TRADE_DATE = date(2024, 1, 8)
# Training cutoff: models train on data up to this date and predict later dates.
TRAIN_END_DATE = date(2023, 12, 15)
# Date range for comparing returns across symbols.
COMPARE_FROM = date(2023, 11, 1)
COMPARE_TO = date(2023, 12, 29)
