"""Landing zone for raw responses, stored as JSON Lines in one `run_date=<date>` partition per run.

A corrupt record is read as a failed response with the raw line as its body, so it is quarantined downstream.
"""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, expr

from candleworks.schemas import DATE, INT, LONG, RESPONSE_SCHEMA, STRING, struct_of

LANDED_RESPONSE_SCHEMA = struct_of(
    RESPONSE_SCHEMA, list_pos=LONG, path=STRING, page_no=INT
)

# Spark puts partition columns last. The schema must match, or a stream started on an empty directory fails later.
_LINE_SCHEMA = struct_of(
    (field for field in LANDED_RESPONSE_SCHEMA if field.name != "run_date"),
    broken_line=STRING,
    run_date=DATE,
)
_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "columnNameOfCorruptRecord": "broken_line",
    # By default, a stream skips files more than a week older than the latest one, such as restored files.
    "maxFileAge": "36500d",
}


def create_landing_writer(responses_df: DataFrame) -> DataFrameWriter:
    """Create a writer for responses in the landing format."""
    return responses_df.write.format("json").options(**_OPTIONS)


def land_responses(responses_df: DataFrame, landing_dir: str) -> None:
    """Append raw responses to their `run_date` partitions."""
    create_landing_writer(responses_df.hint("rebalance", "run_date")).partitionBy(
        "run_date"
    ).save(landing_dir, mode="append")


def read_landed(
    spark: SparkSession, landing_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read all landed responses, or a single `run_date` partition without listing the others."""
    path = landing_dir if run_date is None else f"{landing_dir}/run_date={run_date}"
    return _lines_to_responses(
        spark.read.schema(_LINE_SCHEMA)
        .options(basePath=landing_dir, **_OPTIONS)
        .json(path)
    )


def stream_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed responses as a streaming DataFrame."""
    return _lines_to_responses(
        spark.readStream.schema(_LINE_SCHEMA).options(**_OPTIONS).json(landing_dir)
    )


def _lines_to_responses(lines_df: DataFrame) -> DataFrame:
    corrupt_record_overrides = {
        "http_status": expr("if(broken_line IS NULL, http_status, NULL)"),
        "body": coalesce("broken_line", "body"),
        "error_text": expr(
            "if(broken_line IS NULL, error_text, 'unreadable line in a landed file')"
        ),
    }
    return lines_df.withColumns(corrupt_record_overrides).select(
        LANDED_RESPONSE_SCHEMA.names
    )
