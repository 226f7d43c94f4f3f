"""Detect and remove training documents that contain benchmark text, using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    when,
)

from candleworks.llm.positional_index import (
    WORD_PATTERN,
    find_phrases,
    build_postings,
    tokenize,
)
from candleworks.llm.rows import (
    ROW_KEY,
    join_null_safe,
    row_key_columns,
    text_or_empty,
    drop_by_row_key,
)
from candleworks.llm.scratch import smaller_splits, working_tables, materialize


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per match of a benchmark window, with `ROW_KEY`, `item_id`, `start`, `length` and `exact`.

    A window is `window_words` consecutive words of an item's `text`, or the whole text if it is shorter. Null and
    empty texts have no words and never match. Non-exact matches are proximity matches within `slop` words. Duplicate
    rows in either table count once. Item IDs are cast to strings, with null mapped to the empty string. Other columns
    are ignored. To reuse an index across benchmarks, pass the persisted output of `build_postings` as `index`.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    with working_tables(docs.sparkSession) as write:
        windows = write(_extract_windows(benchmark, window_words))
        phrases = write(
            windows.select("phrase")
            .distinct()
            .withColumn("phrase_id", monotonically_increasing_id())
        )
        if index is None:
            # Sorting a shard's postings takes about twenty times the memory of its compressed texts.
            with smaller_splits(docs.sparkSession, times=4):
                index = write(build_postings(docs))
        matches = find_phrases(index, docs, phrases, slop)
        items = windows.join(phrases, "phrase").select(
            "phrase_id", "item_id", F.size("phrase").alias("length")
        )
        return materialize(
            matches.join(items, "phrase_id").select(
                *ROW_KEY, "item_id", "start", "length", "exact"
            )
        )


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit` (words in exact matches), `contaminated` and two sorted arrays.

    `items` lists the benchmark items with an exact match, and `near_items` those with only proximity matches. Rows
    without matches, such as null or empty texts, have zero hits and empty arrays.
    """
    hit_positions = (
        matches.filter("exact")
        .selectExpr(*ROW_KEY, "explode(sequence(start, start + length - 1))")
        .distinct()
    )
    exact_item_ids = collect_set(when(col("exact"), col("item_id")))
    items = matches.groupBy(*ROW_KEY).agg(
        sort_array(exact_item_ids).alias("items"),
        sort_array(array_except(collect_set("item_id"), exact_item_ids)).alias(
            "near_items"
        ),
    )
    rows = docs.select(
        *row_key_columns(),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    rows = join_null_safe(
        join_null_safe(rows, items, ROW_KEY, "left"),
        hit_positions.groupBy(*ROW_KEY).count(),
        ROW_KEY,
        "left",
    )
    return rows.selectExpr(
        "doc_id",
        "n_words",
        "nvl(count, 0) AS n_hit",
        "count IS NOT NULL AS contaminated",
        "nvl(items, array()) AS items",
        "nvl(near_items, array()) AS near_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows matched by `find_benchmark_matches`, keeping all columns. By default only exact matches count."""
    return drop_by_row_key(
        docs,
        find_benchmark_matches(docs, benchmark, window_words, slop)
        .select(*ROW_KEY)
        .distinct(),
    )


def _extract_windows(benchmark: DataFrame, size: int) -> DataFrame:
    items = benchmark.select(
        expr("nvl(string(item_id), '') AS item_id"),
        tokenize(text_or_empty()).alias("words"),
    )
    windows_expr = f"transform(sequence(1, greatest(size(words) - {size} + 1, 1)), first -> slice(words, first, {size}))"
    return (
        items.selectExpr("item_id", f"explode({windows_expr}) AS phrase")
        .filter("size(phrase) > 0")
        .distinct()
    )
