"""Upsert a batch of bars into a target table, or preview the effects of a merge.

The merge key is symbol and time. Symbols are compared exactly and null keys never match. Each matched target row has
all seven measures overwritten, including with nulls, and keeps its original insert timestamp. Conflicting batch rows
for a key make the update ambiguous, so its target rows are left unchanged. All unmatched batch rows are inserted,
including duplicates.

One side of each join is reduced to one row per key, so duplicate keys cannot cause fan-out. The `upsert` functions
expect only the target rows for the batch's dates; the previews take a full daily history and shuffle only those dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from candleworks.functions.logic import filled, concat_matching_labels
from candleworks.operators.joins import (
    join_summary,
    exclude_matching_dates,
    filter_to_matching_dates,
)
from candleworks.schemas import (
    ACTION,
    CHANGED,
    DAILY,
    INSERTED,
    KEPT,
    MEASURES,
    QUARANTINED,
    INSERT_TS,
    UPDATED,
    Grain,
)

# The role of a staged row in a database-side merge.
MERGE_ROLE = "merge_role"
CORRECTION = "correction"
CANDIDATE = "candidate"
DISPUTED = "disputed"

# True if all rows in a group have identical measures. Unlike a distinct count, this needs no extra shuffle.
_MEASURES_AGREE_SQL = " AND ".join(
    f"min({m}) <=> max({m}) AND count({m}) IN (0, count(1))" for m in MEASURES
)


def aggregate_batch_by_key(batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate the batch to one row per non-null key.

    `agreed` is true if the key's rows have identical measures. The `new_<measure>` columns are meaningful only then.
    """
    new_measures = (F.expr(f"max({m}) AS new_{m}") for m in MEASURES)
    return (
        batch.filter(filled(*key_columns))
        .groupBy(*key_columns)
        .agg(F.expr(f"{_MEASURES_AGREE_SQL} AS agreed"), *new_measures)
    )


def find_matched_keys(
    target: DataFrame, batch: DataFrame, grain: Grain = DAILY
) -> DataFrame:
    """Return the distinct keys present in both the target and the batch."""
    return _select_distinct_keys(
        join_summary(
            target, _select_distinct_keys(batch, grain), grain.key, "left_semi"
        ),
        grain,
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    grain: Grain = DAILY,
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Return all rows after the merge, each with its `action` and a `changed` flag for modified target rows.

    Conflicting batch rows for an existing key are included as quarantined ('set_aside'). Each batch key is resolved
    once, and a single join applies the result to both target and batch rows. Pass the output of `find_matched_keys`
    as `matched_keys`, if already available, to save a scan of the target.
    """
    target_keys = (
        _select_distinct_keys(target, grain) if matched_keys is None else matched_keys
    ).withColumn("matched", lit(True))
    batch_summary = aggregate_batch_by_key(batch, grain.key).join(
        target_keys, grain.key, "left"
    )
    # Matched, non-conflicting batch rows get a null action and are dropped: the updated target rows carry their values.
    action = (
        when(col("stored"), when(col("agreed"), UPDATED).otherwise(KEPT))
        .when(isnull("matched"), INSERTED)
        .when(~col("agreed"), QUARANTINED)
    )
    joined = join_summary(
        _union_stored_and_batch(target, batch, grain.columns),
        batch_summary,
        grain.key,
        "left",
    )
    return _apply_non_conflicting_updates(
        joined.withColumn(ACTION, action).filter(filled(ACTION)), grain
    )


def upsert_runs(
    target: DataFrame, batches: DataFrame, grain: Grain = DAILY
) -> DataFrame:
    """Upsert multiple runs in a single pass, equivalent to calling `upsert` for each `run_date` in order.

    A new key takes its rows and insert timestamps from the first run that contains it. Every key takes its final
    measures from the latest run in which its rows do not conflict.
    """
    latest_measures = (
        F.expr(f"max_by(new_{m}, if(agreed, run_date, NULL)) AS new_{m}")
        for m in MEASURES
    )
    batch_summary = (
        aggregate_batch_by_key(batches, [*grain.key, "run_date"])
        .groupBy(*grain.key)
        .agg(
            F.min("run_date").alias("first_run"),
            bool_or("agreed").alias("agreed"),
            *latest_measures,
        )
    )
    unmatched = _filter_unmatched(target, batches, grain).select(
        *grain.columns, "run_date"
    )
    joined = join_summary(
        target.unionByName(unmatched, allowMissingColumns=True),
        batch_summary,
        grain.key,
        "left",
    )
    action = (
        when(col("run_date").isNotNull(), INSERTED)
        .when(col("agreed"), UPDATED)
        .otherwise(KEPT)
    )
    return _apply_non_conflicting_updates(
        joined.filter("(run_date > first_run) IS NOT TRUE").withColumn(ACTION, action),
        grain,
    )


def upsert_latest(
    target: DataFrame, batch: DataFrame, grain: Grain, order: Sequence[str]
) -> DataFrame:
    """Return one row per key with its latest measures by the `order` columns and its earliest insert timestamp.

    Both sides carry the `order` columns, so the upsert is idempotent and independent of batch boundaries and arrival
    order. Target keys are already unique, so only the batch is deduplicated.
    """
    latest_records = batch.groupBy(*grain.key).agg(
        F.min(INSERT_TS).alias("first_stamp"),
        F.expr(f"max(struct({', '.join([*order, *MEASURES])})) AS newest"),
    )
    is_newer = f"struct({', '.join(f'newest.{name}' for name in order)}) > struct({', '.join(order)})"
    joined = target.selectExpr("*", "true AS stored").join(
        latest_records, grain.key, "full"
    )
    return joined.selectExpr("*", f"stored IS NULL OR {is_newer} AS wins").selectExpr(
        f"least({INSERT_TS}, first_stamp) AS {INSERT_TS}",
        *grain.key,
        *(f"if(wins, newest.{name}, {name}) AS {name}" for name in (*MEASURES, *order)),
        f"CASE WHEN stored IS NULL THEN '{INSERTED}' WHEN wins THEN '{UPDATED}' ELSE '{KEPT}' END AS {ACTION}",
        f"stored IS NOT NULL AND (wins OR NOT least({INSERT_TS}, first_stamp) <=> {INSERT_TS}) AS {CHANGED}",
    )


def with_merge_roles(batch: DataFrame, grain: Grain = DAILY) -> DataFrame:
    """Add `merge_role` to prepare a batch for a database-side merge, without reading the target.

    Each row is an insert 'candidate', or 'disputed' if its key has conflicting rows. Each non-conflicting key also gets
    a single 'correction' row, so that no target row is matched twice.
    """
    batch_summary = aggregate_batch_by_key(batch, grain.key)
    corrections = batch_summary.filter("agreed").selectExpr(
        *grain.key,
        *(f"new_{m} AS {m}" for m in MEASURES),
        f"'{CORRECTION}' AS {MERGE_ROLE}",
    )
    role = when(~col("agreed"), DISPUTED).otherwise(CANDIDATE).alias(MERGE_ROLE)
    staged_rows = join_summary(
        batch, batch_summary.filter("NOT agreed"), grain.key, "left"
    ).select(*grain.columns, role)
    return staged_rows.unionByName(corrections, allowMissingColumns=True)


def update_matched(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return every target row after merging a daily batch, with `action` set to 'updated' or 'kept'."""
    joined = join_summary(
        filter_to_matching_dates(target, batch),
        aggregate_batch_by_key(batch, DAILY.key),
        DAILY.key,
        "left",
    )
    merged = _apply_non_conflicting_updates(
        joined.withColumn(ACTION, when(col("agreed"), UPDATED).otherwise(KEPT)), DAILY
    )
    return merged.drop(CHANGED).union(
        exclude_matching_dates(target, batch).select(*DAILY.columns, lit(KEPT))
    )


def insert_unmatched(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of a daily batch whose key is not in the target, with `action` set to 'inserted'."""
    return _filter_unmatched(
        filter_to_matching_dates(target, batch), batch, DAILY
    ).select(*DAILY.columns, lit(INSERTED).alias(ACTION))


def find_duplicate_batch_keys(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the duplicate keys in a daily batch, with a `verdict` classifying their effect on the target."""
    duplicate_keys = (
        batch.filter(filled(*DAILY.key))
        .groupBy(*DAILY.key, *MEASURES)
        .count()
        .groupBy(*DAILY.key)
        .agg(F.sum("count").alias("n_staged"), count("*").alias("n_versions"))
        .filter("n_staged > 1")
    )
    verdict = (
        when(col("n_stored") == 0, "duplicate_insert")
        .when(col("n_versions") > 1, "ambiguous_update")
        .otherwise("harmless")
    )
    key_counts = duplicate_keys.join(
        _count_rows_per_key(filter_to_matching_dates(target, batch)), DAILY.key, "left"
    )
    return key_counts.fillna(0, ["n_stored"]).withColumn("verdict", verdict)


def count_merge_actions_by_date(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Count the rows per date that merging a daily batch would update, insert and keep, and those kept on conflict."""
    batch_summary = batch.groupBy(*DAILY.key).agg(
        count("*").alias("n_staged"), F.expr(f"{_MEASURES_AGREE_SQL} AS agreed")
    )
    key_counts = batch_summary.join(
        _count_rows_per_key(filter_to_matching_dates(target, batch)), DAILY.key, "left"
    )
    daily_totals = target.groupBy("event_date").agg(count("*").alias("n_total"))
    sum_exprs = {
        "n_total": "n_total",
        "n_updated": "if(agreed, n_stored, 0)",
        "n_inserted": "if(n_stored IS NULL, n_staged, 0)",
        "n_conflicts": "if(NOT agreed, n_stored, 0)",
    }
    return (
        key_counts.unionByName(daily_totals, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in sum_exprs.items()
            )
        )
        .selectExpr(
            "event_date",
            "n_updated",
            "n_inserted",
            "n_total - n_updated AS n_kept",
            "n_conflicts",
        )
    )


def build_change_feed(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a daily batch's inserts and updates with old and new close and volume, excluding no-op updates."""
    changed_measures = concat_matching_labels(
        {m: F.expr(f"NOT ({m} <=> new_{m})") for m in MEASURES}
    )
    updates = (
        join_summary(
            filter_to_matching_dates(target, batch),
            aggregate_batch_by_key(batch, DAILY.key).filter("agreed"),
            DAILY.key,
        )
        .withColumn("changed_measures", changed_measures)
        .filter("changed_measures != ''")
        .selectExpr(
            "'update' AS change_type",
            INSERT_TS,
            *DAILY.key,
            "changed_measures",
            "close_price AS old_close",
            "new_close_price AS new_close",
            "trading_volume AS old_volume",
            "new_trading_volume AS new_volume",
        )
    )
    inserts = insert_unmatched(target, batch).selectExpr(
        "'insert' AS change_type",
        INSERT_TS,
        *DAILY.key,
        "close_price AS new_close",
        "trading_volume AS new_volume",
    )
    return updates.unionByName(inserts, allowMissingColumns=True)


def _union_stored_and_batch(
    target: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return target.selectExpr(*columns, "true AS stored").union(
        batch.selectExpr(*columns, "false AS stored")
    )


def _select_distinct_keys(df: DataFrame, grain: Grain) -> DataFrame:
    return df.select(*grain.key).distinct()


def _count_rows_per_key(target: DataFrame) -> DataFrame:
    return target.groupBy(*DAILY.key).agg(count("*").alias("n_stored"))


def _filter_unmatched(target: DataFrame, batch: DataFrame, grain: Grain) -> DataFrame:
    return join_summary(
        batch, _select_distinct_keys(target, grain), grain.key, "left_anti"
    )


def _apply_non_conflicting_updates(df: DataFrame, grain: Grain) -> DataFrame:
    measure_exprs = (f"if(agreed, new_{m}, {m}) AS {m}" for m in MEASURES)
    is_unchanged = " AND ".join(f"{m} <=> new_{m}" for m in MEASURES)
    changed_expr = f"{ACTION} = '{UPDATED}' AND NOT ({is_unchanged}) AS {CHANGED}"
    return df.selectExpr(INSERT_TS, *grain.key, *measure_exprs, ACTION, changed_expr)
