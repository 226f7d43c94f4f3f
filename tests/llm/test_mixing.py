"""Tests for Sainte-Lague apportionment against sequential seat allocation, and for source mixes against their targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from candleworks.llm import mixing
from candleworks.llm.apportionment import allocate_sainte_lague
from candleworks.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, table, words

RNG = random.Random(6)
SOURCES = ["hot"] * 200 + ["Z", "a", "😀", "￿", ""] * 50 + ["small"] * 18 + ["tiny"]
ROWS = [
    *(
        (n, " ".join(f"{n}.{i}" for i in range(RNG.randrange(400))), None, s)
        for n, s in enumerate(SOURCES)
    ),
    (8000, None, None, "wordless"),
    *((*row, None, None) for row in EDGE_CASE_ROWS),
]
SMALL_SHARDS = MixConfig(shard_rows=16)


def sum_by_source(plan: list, column: str) -> Counter:
    totals = Counter()
    for row in plan:
        totals[row.source] += row[column]
    return totals


def redistribute_targets(
    sizes: dict, weights: dict, total: float, max_repeats: int
) -> dict:
    targets = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_repeats * sizes[source]
        for source in targets
        if targets[source] > max_repeats * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | redistribute_targets(
            sizes, uncapped_weights, total - sum(capped.values()), max_repeats
        )
        if capped
        else targets
    )


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return plan_mix(documents(spark, ROWS), SMALL_SHARDS).collect()


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    parties, expected = [], Counter()
    for assembly in range(60):
        votes = RNG.choices([1, 1, 2, 3, 9, 50, 1000], k=RNG.randrange(1, 12))
        total_seats, seats = RNG.choice([0, 1, 2, 7, 40, 300]), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda p: Fraction(votes[p], 2 * seats[p] + 1),
                )
            ] += 1
        parties += [
            (assembly, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected.update((assembly, party, count) for party, count in enumerate(seats))
    assert (
        rows_of(
            allocate_sainte_lague(
                table(
                    spark, "assembly long, party long, votes long, house long", parties
                )
            )
        )
        == expected
    )


def test_targets_are_capped_redistributed_and_met_within_one_block(plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in ROWS
    )
    sizes = sum_by_source(plan, "size")
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([1, 2, 3])))
    targets = redistribute_targets(sizes, weights, sizes.total(), 3)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sum_by_source(plan, "taken")) == pytest.approx(targets, rel=0.005)
    assert all(
        row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        for row in plan
    )
    assert sum_by_source(plan, "taken")["tiny"] == 3 * sizes["tiny"]


def test_sampling_depends_on_seed_but_not_partitioning(spark, plan):
    def count_samples(rows: list) -> Counter:
        return Counter((row.doc_id, row.taken) for row in rows)

    assert count_samples(
        plan_mix(documents(spark, ROWS[::-1], 7), SMALL_SHARDS).collect()
    ) == count_samples(plan)
    assert count_samples(
        plan_mix(documents(spark, ROWS), MixConfig(shard_rows=16, seed=1)).collect()
    ) != count_samples(plan)


def test_mixed_word_counts_match_plan(spark, plan):
    actual_counts = Counter()
    planned_counts = Counter()
    word_repeats = Counter()
    for row in mix_documents(documents(spark, ROWS), SMALL_SHARDS).collect():
        assert row.n_words == len(words(row.text)) > 0 and row.taken == "extra"
        actual_counts[row.doc_id] += row.n_words
        word_repeats.update(words(row.text) if row.source else [])
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts and max(word_repeats.values()) == 3


def test_named_weights_exclude_unlisted_sources(spark):
    plan = plan_mix(
        documents(spark, ROWS), MixConfig({"hot": 3, None: 1}, share=0.2, max_repeats=1)
    ).collect()
    total = 0.2 * sum_by_source(plan, "size").total()
    assert dict(+sum_by_source(plan, "taken")) == pytest.approx(
        {"hot": 0.75 * total, None: 0.25 * total}, rel=0.005
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ", None, "a")]])
def test_corpus_without_words_yields_zero_targets_and_samples(spark, rows):
    assert list(
        rows_of(plan_mix(documents(spark, rows)), "target", "taken").elements()
    ) == [(0, 0)] * len(rows)


@pytest.mark.parametrize(
    "choice", [{"weights": ()}, {"weights": {"a": -1}}, {"max_repeats": 0}]
)
def test_rejects_invalid_config(choice):
    with pytest.raises(ValueError):
        MixConfig(**choice)


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    shard_sizes = []
    original_draw_blocks = mixing._draw_blocks

    def spy_draw_blocks(df, block_words, config):
        shard_sizes.extend(
            shard["count"]
            for shard in df.groupBy("source_no", "shard").count().collect()
        )
        return original_draw_blocks(df, block_words, config)

    monkeypatch.setattr(mixing, "_draw_blocks", spy_draw_blocks)
    plan = plan_mix(
        documents(spark, [(None, "the same row", None, "web")] * 600),
        MixConfig(shard_rows=50),
    )
    assert [row.taken for row in plan.collect()] == [3] * 600 and max(shard_sizes) <= 50


def test_text_of_duplicate_rows_is_distributed_across_tasks(spark):
    docs = documents(spark, [(None, "the same row", None, "web")] * 900)
    mixed_df = mix_documents(docs, MixConfig(shard_rows=10)).select(
        spark_partition_id(), "text"
    )
    words_by_task = Counter(
        task for task, text in mixed_df.collect() for _ in words(text)
    )
    assert words_by_task.total() == 2700 and max(words_by_task.values()) < 900


def test_rows_with_same_id_and_text_preserve_other_columns(spark):
    rows = [
        (1, "one id and one text", lang, "web")
        for lang in ("de", "en", "en", "fr", None)
    ]
    assert rows_of(
        mix_documents(documents(spark, rows)), "doc_id", "text", "lang", "source"
    ) == Counter(rows)
