"""Batch or incremental deduplication of boilerplate lines shared by many documents.

    index = LineIndex.empty(spark).insert(extract_line_keys(january)).insert(extract_line_keys(february)).delete(deleted)
    cleaned = remove_repeated_lines(current, index)

Rerunning on the original texts after a deletion restores lines that are no longer repeated or have a new `keeper`
(the document that retains them).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, length, posexplode, split

from candleworks.llm.line_index import LineIndex
from candleworks.llm.rows import (
    ROW_KEY,
    hint_shuffle_hash,
    join_null_safe,
    select_keyed_texts,
)
from candleworks.llm.scratch import working_tables, materialize
from candleworks.llm.text import ascii_lower, sha256, strip_whitespace

MIN_LINE_LENGTH = 40


def extract_line_keys(docs: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return `ROW_KEY`, `line_no` and `key` for each line with at least `min_length` code points after trimming.

    The key is the SHA-256 of the trimmed line with A-Z lowercased.
    """
    lines = select_keyed_texts(docs).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    eligible_lines = lines.filter(length(strip_whitespace("line")) >= min_length)
    return eligible_lines.select(
        *ROW_KEY, "line_no", sha256(ascii_lower(strip_whitespace("line"))).alias("key")
    )


def remove_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_length: int = MIN_LINE_LENGTH,
    min_docs: int = 5,
) -> DataFrame:
    """Remove repeated lines and return each row's `doc_id`, `n_lines`, `n_dropped` and cleaned `text`.

    `index` determines which lines are repeated. Without it, a line is repeated if its key occurs in at least `min_docs`
    input documents. The document with the largest id retains all its occurrences of the line. A null or empty text
    counts as one empty line, and a text with all lines dropped becomes empty. Rows with the same id, including null,
    count as one document. Other columns are ignored, and empty input returns an empty result.
    """
    with working_tables(docs.sparkSession) as write:
        lines = write(extract_line_keys(docs, min_length))
        index = index or LineIndex.empty(docs.sparkSession, min_docs).insert(lines)
        duplicate_lines = lines.join(write(index.repeated_among(lines)), "key").filter(
            "NOT doc_id <=> keeper"
        )
        dropped_by_row = materialize(
            duplicate_lines.groupBy(*ROW_KEY).agg(
                collect_set("line_no").alias("dropped")
            )
        )
    joined = join_null_safe(
        select_keyed_texts(docs), hint_shuffle_hash(dropped_by_row), ROW_KEY, "left"
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return joined.selectExpr(
        "doc_id", r"split(text, '\n') AS lines", "nvl(dropped, array()) AS dropped"
    ).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        rf"array_join({retained_lines_expr}, '\n') AS text",
    )
