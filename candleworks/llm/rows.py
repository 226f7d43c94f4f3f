"""Row keys for documents, and helpers for joining results back to the documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Ids may be null or duplicated, so rows use a composite key of the id and a hash of the text.
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the expressions that compute `ROW_KEY` from a documents table."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `ROW_KEY`, a non-null `text` and any `extra_cols`."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"), *extra_cols)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"{name}_on_the_right" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Mark `results` as the build side of a shuffle hash join with their source texts.

    Results grow with the corpus and compress so well that file size is a poor estimate, so they are never broadcast.
    They are far smaller than the texts in the same partition, so they fit in memory and the texts need not be sorted.
    """
    return results.hint("shuffle_hash")


def join_by_row_key(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `results` to `docs` on `ROW_KEY`, nesting each document in a `document` struct to avoid name collisions."""
    nested_docs = docs.select(*row_key_columns(), struct("*").alias("document"))
    return join_null_safe(nested_docs, hint_shuffle_hash(results), ROW_KEY, how)


def drop_by_row_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose `ROW_KEY` is in `rejected`, keeping all columns."""
    return join_by_row_key(docs, rejected.select(*ROW_KEY), "left_anti").select(
        "document.*"
    )
