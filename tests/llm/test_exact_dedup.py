"""Tests for exact deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from candleworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from candleworks.llm.text import sha256
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents

ROWS = [
    *((n, "hot" if n % 3 == 0 else f"text {n // 4}") for n in range(300)),
    (400, "Hot"),
    (401, "hot "),
    *EDGE_CASE_ROWS,
]


def colliding_digest(text):
    return length(text) % 2


def group_ids_by_text() -> dict[str, list[int | None]]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_maps_each_row_to_max_id_in_duplicate_group(spark, digest):
    groups = [(doc_id, group_ids_by_text()[text or ""]) for doc_id, text in ROWS]
    actual = find_exact_duplicates(
        documents(spark, ROWS, partitions=7), salts=3, digest=digest
    ).drop("digest")
    assert rows_of(actual) == Counter(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1]) for doc_id, ids in groups
    )


@pytest.mark.parametrize("digest", [xxhash64, colliding_digest])
def test_keeps_one_row_per_text_and_preserves_columns(spark, digest):
    docs = documents(spark, ROWS, partitions=7)
    deduplicated = drop_exact_duplicates(docs, salts=3, digest=digest)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated, "doc_id", "text", "salt") == Counter(
        (ids[-1], t, "extra") for t, ids in group_ids_by_text().items()
    )


def test_preserves_null_text_in_retained_row(spark):
    assert rows_of(
        drop_exact_duplicates(documents(spark, [(1, ""), (2, None)])), "doc_id", "text"
    ) == {(2, None): 1}


def test_tie_breaking_is_independent_of_input_order(spark):
    tied_rows = [(1, "same", "en"), (1, "same", None), (1, "same", "de")]
    forward_result, reversed_result = (
        rows_of(drop_exact_duplicates(documents(spark, rows, 1)))
        for rows in (tied_rows, tied_rows[::-1])
    )
    assert forward_result == reversed_result and forward_result.total() == 1


def test_partially_aggregates_duplicates_before_first_shuffle(spark, capsys):
    drop_exact_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id % 2) AS text")
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "salt" in pre_shuffle_plan and "partial_max" in pre_shuffle_plan


def test_empty_input_has_no_duplicate_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
