"""Read input tables from a folder containing one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas
from candleworks.runtime import spread

INPUT_SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "price_rules": schemas.PRICE_RULE_SCHEMA,
    "watch_configs": schemas.WATCH_CONFIG_SCHEMA,
    "bar_responses": schemas.RESPONSE_SCHEMA,
    "daily_bars": schemas.DAILY.schema,
    "staged_bars": schemas.DAILY.schema,
    "minute_bars": schemas.INTRADAY.schema,
    "minute_payloads": schemas.PAYLOAD_SCHEMA,
    "trades": schemas.TRADE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so a load can validate it.

    With a declared schema, a missing column would be read as nulls that overwrite stored values.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw response archive, partitioned for decoding on all cores."""
    return spread(read_table(spark, folder, "bar_responses"), "response_id")


def read_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read user configs, partitioned for parsing on all cores."""
    return spread(read_table(spark, folder, "watch_configs"), "config_id")
