"""Tests for batch and incremental line deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import length

from candleworks.llm.cuckoo import CuckooFilter
from candleworks.llm.line_dedup import extract_line_keys, remove_repeated_lines
from candleworks.llm.line_index import LineIndex
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, documents, table

RNG = random.Random(3)
FOOTERS = [f"footer number {i} of a page that many others link to" for i in range(60)]
BOUNDARY_TEXT = "\n".join(
    ["😀" * 40, "é" * 39 + " " * 9, f" \t{FOOTERS[0].upper()}\r", "", "É" * 40]
)
ROWS = [
    *(
        (n, "\n".join([f"own line {n}", *RNG.choices(FOOTERS[: n + 1], k=8)]))
        for n in range(70)
    ),
    *((n, BOUNDARY_TEXT) for n in range(100, 104)),
    (104, BOUNDARY_TEXT.replace("É", "é")),
    (None, FOOTERS[1]),
    (5, FOOTERS[2]),
    (-1, "\n".join(FOOTERS * 300)),
    *EDGE_CASE_ROWS,
]


def reference_line_dedup(rows: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("rows", [ROWS, []])
def test_repeated_lines_are_kept_only_in_document_with_largest_id(spark, rows):
    assert rows_of(
        remove_repeated_lines(documents(spark, rows))
    ) == reference_line_dedup(rows)


def test_index_stays_consistent_after_inserts_and_deletes(spark, tmp_path):
    index = LineIndex.empty(spark, shards=2).insert(
        extract_line_keys(documents(spark, ROWS[:9]))
    )
    initial_filter_sizes = rows_of(index.filters.select(length("filter")))
    index.insert(extract_line_keys(documents(spark, ROWS[4:]))).save(
        str(tmp_path / "index")
    )
    index = LineIndex.load(spark, str(tmp_path / "index"))
    assert min(rows_of(index.filters.select(length("filter")))) > max(
        initial_filter_sizes
    )
    assert rows_of(
        remove_repeated_lines(documents(spark, ROWS), index)
    ) == reference_line_dedup(ROWS)

    deleted_ids = [None, 104, 12345, *range(40, 70)]
    remaining = [row for row in ROWS if row[0] not in deleted_ids]
    index = index.delete(table(spark, "doc_id long", zip(deleted_ids)))
    assert rows_of(
        remove_repeated_lines(documents(spark, remaining), index)
    ) == reference_line_dedup(remaining)
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row["filter"], "<u2"))
        for row in index.filters.collect()
    )
    assert n_fingerprints == index.counts.filter("n_docs >= 5").count()


def test_exact_counts_reject_filter_false_positives(spark):
    lines = extract_line_keys(documents(spark, ROWS[:9]))
    permissive_index = LineIndex.empty(spark, min_docs=1).insert(lines)
    n_confirmed = replace(permissive_index, min_docs=5).repeated_among(lines).count()
    assert (
        0
        < n_confirmed
        == permissive_index.counts.filter("n_docs >= 5").count()
        < permissive_index.counts.count()
    )


def test_load_rejects_partially_saved_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))


def test_cuckoo_filter_retains_keys_after_evictions_and_deletes():
    initial_keys, added_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 200_000), [4000, 7500]
    )
    cuckoo = CuckooFilter.holding(initial_keys)
    assert cuckoo.insert(added_keys)
    cuckoo.delete(initial_keys[:2000])
    restored = CuckooFilter(cuckoo.to_bytes())
    assert (
        restored.contains(initial_keys[2000:]).all()
        and restored.contains(added_keys).all()
    )
    assert (
        restored.contains(initial_keys[:2000]).mean() < 0.002
        and restored.contains(absent_keys).mean() < 0.0003
    )
    assert not restored.insert(absent_keys[:5000])
