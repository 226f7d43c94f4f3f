"""Decode the provider's raw responses.

A response is valid if its status is below 400 and its body is one complete JSON object. Its bars are the objects in
the `results` array. An invalid value affects only its own field, and an invalid response does not affect other rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from candleworks.functions import json_values
from candleworks.functions.logic import pushdown_barrier, evaluate_once
from candleworks.schemas import (
    LONG,
    PROVIDER_BAR_SCHEMA,
    RESPONSE_SCHEMA,
    STRING,
    struct_of,
)

OK, RATE_LIMITED, HTTP_ERROR, REQUEST_ERROR = OUTCOMES = (
    "ok",
    "rate_limited",
    "http_error",
    "request_error",
)
FIRST_ERROR_STATUS = 400
TOO_MANY_REQUESTS = 429
REJECTED_RESPONSE_SCHEMA = struct_of(RESPONSE_SCHEMA, outcome=STRING)

_WRAPPED_BODY_SCHEMA = struct_of(
    items=ArrayType(struct_of(results=ArrayType(PROVIDER_BAR_SCHEMA), body_hash=LONG)),
    misfit=STRING,
)


def accepted_body() -> Column:
    """Return the response body if the HTTP status is below 400, otherwise null."""
    return when(col("http_status") < FIRST_ERROR_STATUS, col("body"))


def extract_bar_objects(document: Column) -> Column:
    """Extract bars as tagged values from a `json_values.parse_json_object` result; empty without a `results` array."""
    results = json_values.extract_fields(document, ["results"])["results"]
    return F.filter(json_values.elements(results), json_values.is_object)


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Add `outcome` and the typed array `bars`, which is null unless the outcome is 'ok'. Supports streaming input.

    Most bodies match the declared schema and are parsed once. Only the rest fall back to field-by-field parsing.
    """
    status = col("http_status")
    outcome = (
        when(status == TOO_MANY_REQUESTS, RATE_LIMITED)
        .when(status >= FIRST_ERROR_STATUS, HTTP_ERROR)
        .when(col("bars").isNotNull(), OK)
        .otherwise(REQUEST_ERROR)
    )
    return responses_df.withColumn(
        "bars", pushdown_barrier(_parse_typed_bars())
    ).withColumn("outcome", outcome)


def clear_decoded_bodies(decoded_df: DataFrame) -> DataFrame:
    """Set `body` to null for successfully decoded responses, which makes the rows much cheaper to cache."""
    return decoded_df.withColumn("body", when(col("outcome") != OK, col("body")))


def filter_rejected_responses(decoded_df: DataFrame) -> DataFrame:
    """Return failed responses with their raw fields and outcome."""
    return decoded_df.filter(col("outcome") != OK).select(
        REJECTED_RESPONSE_SCHEMA.names
    )


def count_outcomes(decoded_df: DataFrame) -> DataFrame:
    """For each run date, count responses by outcome and valid responses with no bars."""
    return decoded_df.groupBy("run_date").agg(
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ),
        count_if(array_size("bars") == 0).alias("n_empty"),
    )


@cache
def _parse_typed_bars() -> Column:
    body = accepted_body()

    def extract_bars(wrapped: Column) -> Column:
        document = get(wrapped["items"], 0)
        sentinel = get(wrapped["items"], 1)
        matches_schema = (
            wrapped["misfit"].isNull()
            & document.isNotNull()
            & (sentinel["body_hash"] == xxhash64(body))
        )
        return when(
            matches_schema, coalesce(array_compact(document["results"]), array())
        ).otherwise(_parse_bars_leniently(body))

    return evaluate_once(_parse_wrapped_body(body), extract_bars)


def _parse_wrapped_body(body: Column) -> Column:
    """Parse the body in an array followed by a sentinel, which is intact only if the body has no trailing content."""
    sentinel = concat(lit(',{"body_hash":'), xxhash64(body).cast("string"), lit("}]}"))
    options = {**json_values.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return from_json(
        concat(lit('{"items":['), body, sentinel), _WRAPPED_BODY_SCHEMA, options
    )


def _parse_bars_leniently(body: Column) -> Column:
    """Parse bars from a body that does not match the schema. Return null if it is not a complete JSON object."""

    def cast_bar(bar: Column) -> Column:
        parsers = {
            f.name: (
                json_values.as_bigint if f.dataType == LONG else json_values.as_double
            )
            for f in PROVIDER_BAR_SCHEMA
        }
        return struct(
            *(parse(bar[name]).alias(name) for name, parse in parsers.items())
        )

    def extract_bars(document: Column) -> Column:
        raw_bars = transform(
            extract_bar_objects(document),
            lambda bar: json_values.extract_fields(bar, PROVIDER_BAR_SCHEMA.names),
        )
        return when(document.isNotNull(), transform(raw_bars, cast_bar))

    return evaluate_once(json_values.parse_json_object(body), extract_bars)
