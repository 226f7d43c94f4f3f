"""Test merge semantics on hand-picked rows, and on random rows against a row-by-row reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from candleworks.operators import merge
from candleworks.schemas import DAILY, DATE, LONG, struct_of
from tests.building import EARLIER, LATER, make_bar, bars, day, make_df, run_timestamp
from tests.comparing import rows_of


def merge_row_by_row(target_rows: list[tuple], batch_rows: list[tuple]) -> list[tuple]:
    versions_by_key = defaultdict(set)
    for row in batch_rows:
        versions_by_key[row[1:3]].add(row[3:])
    target_keys = {row[1:3] for row in target_rows if None not in row[1:3]}
    updates_by_key = {
        key: min(versions_by_key[key])
        for key in target_keys
        if len(versions_by_key[key]) == 1
    }
    updated_rows = [
        row[:3] + updates_by_key.get(row[1:3], row[3:]) for row in target_rows
    ]
    return updated_rows + [row for row in batch_rows if row[1:3] not in target_keys]


def generate_random_bars(
    rng: random.Random, inserted_at, n_rows: int = 25
) -> list[tuple]:
    choices = (
        ["A", "a", "A ", "B", "C", None],
        [1, 2, 3, 4, 5, None],
        [1.0, 1.0, 2.0, None],
    )
    return [make_bar(*map(rng.choice, choices), inserted_at) for _ in range(n_rows)]


def test_upsert_assigns_expected_action_to_each_row(spark):
    unmatched_row = make_bar("AAA", 2, 1.0)
    null_key_row = make_bar(None, 3, 4.0)
    target_rows = [
        unmatched_row,
        make_bar("AAA", 3, 2.0),
        make_bar("AAA", 3, 2.5, None),
        make_bar("BBB", 3, 3.0),
        null_key_row,
    ]
    correction = make_bar("AAA", 3, 20.0, LATER, open_price=None)
    conflicting_rows = [
        make_bar("BBB", 3, 5.0, LATER),
        make_bar("BBB", 3, 5.0, LATER, trading_volume=None),
    ]
    new_rows = [
        make_bar("aaa", 3, 30.0, LATER),
        make_bar(None, 3, 4.0, LATER),
        make_bar("CCC", 4, 50.0, LATER),
        make_bar("CCC", 4, 51.0, LATER),
    ]

    merged_df = merge.upsert(
        bars(spark, *target_rows),
        bars(spark, correction, correction, *conflicting_rows, *new_rows),
    )

    expected_by_action = {
        "kept": [unmatched_row, make_bar("BBB", 3, 3.0), null_key_row],
        "updated": [
            make_bar("AAA", 3, 20.0, inserted_at, open_price=None)
            for inserted_at in (EARLIER, None)
        ],
        "inserted": new_rows,
        "set_aside": conflicting_rows,
    }
    expected_rows = (
        (*row, action, action == "updated")
        for action, rows in expected_by_action.items()
        for row in rows
    )
    assert rows_of(merged_df) == Counter(expected_rows)


def test_update_with_identical_values_leaves_row_unchanged(spark):
    merged_df = merge.upsert(
        bars(spark, make_bar("A", 1, None)), bars(spark, make_bar("A", 1, None, LATER))
    )
    assert list(rows_of(merged_df)) == [(*make_bar("A", 1, None), "updated", False)]


@pytest.mark.parametrize("seed", range(3))
def test_upsert_matches_reference_and_separate_update_and_insert(spark, seed):
    rng = random.Random(seed)
    target_rows = generate_random_bars(rng, EARLIER)
    batch_rows = generate_random_bars(rng, LATER)
    target_df = bars(spark, *target_rows)
    batch_df = bars(spark, *batch_rows)

    merged_rows = rows_of(merge.upsert(target_df, batch_df).drop("changed"))

    table_rows = Counter(
        row[:-1] for row in merged_rows.elements() if row[-1] != "set_aside"
    )
    assert table_rows == Counter(merge_row_by_row(target_rows, batch_rows))
    target_keys = {row[1:3] for row in target_rows if None not in row[1:3]}
    n_versions = Counter(row[1:3] for row in set(batch_rows) if row[1:3] in target_keys)
    conflicting_rows = Counter(
        (*row, "set_aside") for row in batch_rows if n_versions[row[1:3]] > 1
    )
    partial_dfs = (
        merge.update_matched(target_df, batch_df),
        merge.insert_unmatched(target_df, batch_df),
    )
    assert merged_rows == sum(map(rows_of, partial_dfs), conflicting_rows)


def test_upsert_is_idempotent_for_non_null_keys(spark):
    rng = random.Random(7)
    batch_df = bars(
        spark,
        *(row for row in generate_random_bars(rng, LATER) if None not in row[1:3])
    )
    merged_once_df = merge.upsert(
        bars(spark, *generate_random_bars(rng, EARLIER)), batch_df
    ).filter("action != 'set_aside'")
    merged_twice_df = merge.upsert(merged_once_df, batch_df).filter(
        "action != 'set_aside'"
    )
    assert rows_of(merged_twice_df, *DAILY.columns) == rows_of(
        merged_once_df, *DAILY.columns
    )


@pytest.mark.parametrize("seed", range(3))
def test_upsert_runs_matches_sequential_merges(spark, seed):
    rng = random.Random(seed)
    target_rows = generate_random_bars(rng, EARLIER, 8)
    rows_by_run = {
        run: generate_random_bars(rng, run_timestamp(run)) for run in range(10, 14)
    }
    batch_rows = [(*row, day(run)) for run, rows in rows_by_run.items() for row in rows]

    merged_df = merge.upsert_runs(
        bars(spark, *target_rows),
        make_df(spark, struct_of(DAILY.schema, run_date=DATE), batch_rows),
    )

    for rows in rows_by_run.values():
        target_rows = merge_row_by_row(target_rows, rows)
    assert rows_of(merged_df, *DAILY.columns) == Counter(target_rows)


def test_upsert_latest_keeps_latest_version_regardless_of_arrival_order(spark):
    schema = struct_of(DAILY.schema, delivery=LONG)
    older_df = make_df(spark, schema, [(*make_bar("AAA", 1, 9.0, EARLIER), 1)])
    newer_df = make_df(spark, schema, [(*make_bar("AAA", 1, None, LATER), 2)])
    for target_df, batch_df, action in [
        (older_df, newer_df, "updated"),
        (newer_df, older_df, "kept"),
    ]:
        merged_df = merge.upsert_latest(target_df, batch_df, DAILY, ["delivery"])
        assert list(rows_of(merged_df).elements()) == [
            (*make_bar("AAA", 1, None, EARLIER), 2, action, True)
        ]
    assert rows_of(
        merge.upsert_latest(older_df, older_df, DAILY, ["delivery"]),
        "action",
        "changed",
    ) == {("kept", False): 1}


def test_upsert_latest_deduplicates_batch_but_not_target(spark, capsys):
    batch_df = bars(spark, make_bar("A", 1, 1.0)).selectExpr("*", "1 AS delivery")
    target_df = spark.range(2).select(
        *(lit(value).alias(name) for name, value in batch_df.first().asDict().items())
    )
    merge.upsert_latest(target_df, batch_df, DAILY, ["delivery"]).explain()
    plan_above_target_scan = capsys.readouterr().out.partition("Range")[0]
    assert (
        "Join" in plan_above_target_scan and "Aggregate" not in plan_above_target_scan
    )
