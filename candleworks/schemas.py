"""Declared schemas for all job inputs and outputs. All timestamps are timezone-naive UTC."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def struct_of(*bases: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SYMBOL = "exchange_symbol"
INSERT_TS = "aud_ins_dttm"

# Merges tag each output row with its merge action. Quarantined rows are not written to the table.
ACTION = "action"
UPDATED, INSERTED, KEPT = ACTIONS = ("updated", "inserted", "kept")
QUARANTINED = "set_aside"
# Whether a merge changed a stored row's values. Most updates are no-ops.
CHANGED = "changed"

MEASURE_FIELDS = struct_of(
    trading_volume=LONG,
    volume_weighted_average_price=DOUBLE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    highest_price=DOUBLE,
    lowest_price=DOUBLE,
    number_of_transactions=LONG,
)
MEASURES = tuple(MEASURE_FIELDS.names)
PRICES = tuple(field.name for field in MEASURE_FIELDS if field.dataType == DOUBLE)


@dataclass(frozen=True)
class Grain:
    """The time granularity of a bar table."""

    name: str
    time_column: str
    time_type: DataType

    @property
    def key(self) -> list[str]:
        """The merge key columns. Tables do not enforce their uniqueness."""
        return [SYMBOL, self.time_column]

    @property
    def schema(self) -> StructType:
        """The bar schema: first-insert timestamp, symbol, time column and the seven measures."""
        return struct_of(
            struct_of(
                **{INSERT_TS: TIME, SYMBOL: STRING, self.time_column: self.time_type}
            ),
            MEASURE_FIELDS,
        )

    @property
    def columns(self) -> list[str]:
        """The column names of the bar schema."""
        return self.schema.names


DAILY = Grain("daily", "event_date", DATE)
INTRADAY = Grain("intraday", "event_datetime", TIME)

# The provider's bar fields: volume, VWAP, open, close, high, low, epoch milliseconds, trade count.
PROVIDER_BAR_SCHEMA = struct_of(
    v=DOUBLE, vw=DOUBLE, o=DOUBLE, c=DOUBLE, h=DOUBLE, l=DOUBLE, t=LONG, n=LONG
)

WATCHLIST_SCHEMA = struct_of(list_pos=LONG, ticker=STRING)
PRICE_RULE_SCHEMA = struct_of(
    rule_pos=LONG, exchange_symbol=STRING, min_price=DOUBLE, max_price=DOUBLE
)
WATCH_CONFIG_SCHEMA = struct_of(config_id=LONG, config_json=STRING)
HTTP_RESULT_SCHEMA = struct_of(http_status=INT, body=STRING, error_text=STRING)
RESPONSE_SCHEMA = struct_of(
    struct_of(response_id=LONG, ticker=STRING, run_date=DATE, run_ts=TIME),
    HTTP_RESULT_SCHEMA,
)
PAYLOAD_SCHEMA = struct_of(
    payload_id=LONG, ticker=STRING, run_ts=TIME, bars=ArrayType(PROVIDER_BAR_SCHEMA)
)
TRADE_SCHEMA = struct_of(
    event_id=LONG,
    exchange_symbol=STRING,
    ts=TIME,
    price=DOUBLE,
    qty=LONG,
    reported_ts=TIME,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and select its columns by name. Extra columns are dropped; nothing is cast."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, found {dtypes.get(field.name, 'no such column')}"
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(schema.names)
