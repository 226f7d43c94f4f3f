"""Tests for the corpus pipeline on a synthetic corpus with injected bad records."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from candleworks.llm.scratch import working_tables, materialize
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    table,
    words,
)

RNG = random.Random(7)
CLEAN = [
    (n, " ".join(generate_words(RNG, 120)), "en", f"source {n % 3}") for n in range(120)
]
TOXIC = [
    (n, " ".join([*generate_words(RNG, 60), "blorf"]), "en", None)
    for n in range(200, 260)
]
QUESTION = "which of these twelve made up words belongs to the test set"
COPY = (-1, CLEAN[0][1])
NEAR_COPY = (300, " ".join(apply_random_edits(RNG, CLEAN[1][1].split(), 1)))
CONTAMINATED_ROW = (301, " ".join([*generate_words(RNG, 50), QUESTION.upper()]))
ROWS = [*CLEAN, *TOXIC, COPY, NEAR_COPY, CONTAMINATED_ROW, *EDGE_CASE_ROWS]
DROPPED_BY_STAGE = {
    "toxicity": [row[:2] for row in TOXIC],
    "exact_dedup": [
        COPY,
        (9001, None),
        (None, None),
        (9004, "the very same row comes twice"),
    ],
    "near_dedup": [NEAR_COPY],
    "decontamination": [CONTAMINATED_ROW],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC)) for row in CLEAN + TOXIC]
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_mix_uses_remaining_rows(spark, tables):
    docs = documents(spark, ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, tables))
        assert filtered_df.dtypes == docs.dtypes
        assert rows_of(filtered_df, "doc_id", "text") + Counter(
            DROPPED_BY_STAGE[name]
        ) == rows_of(docs, "doc_id", "text")
        docs = filtered_df

    mixed_rows = corpus_pipeline.run(spark, tables).collect()
    retained_rows = docs.collect()
    assert {row.doc_id for row in mixed_rows} <= {row.doc_id for row in retained_rows}
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sum(row.n_words for row in mixed_rows) == pytest.approx(
        sum(len(words(row.text)) for row in retained_rows), rel=0.01
    )


def test_every_stage_handles_empty_input(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).isEmpty()


def test_working_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="lost"), working_tables(spark) as write:
        file = Path(write(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise OSError("machine lost")
    assert not file.parents[1].exists() and file.parents[2].exists()
