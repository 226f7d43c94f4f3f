"""Validation and compaction of stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candleworks.functions.logic import filled
from candleworks.operators.quality import (
    deduplicate_bars,
    find_invalid_keys,
    with_failed_checks,
    drop_invalid_bars,
)
from candleworks.schemas import (
    ACTION,
    DAILY,
    KEPT,
    QUARANTINED,
    STRING,
    Grain,
    struct_of,
)
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store


def valid_bars(store: Store, grain: Grain = DAILY) -> RunOutput:
    """Return the output for bars that passed validation."""
    return store.results(f"sound_{grain.name}_bars", grain.schema)


def invalid_bars(store: Store, grain: Grain = DAILY) -> RunOutput:
    """Return the quarantine for bars that failed validation, with the failed checks in `faults`."""
    return store.quarantine(
        f"faulty_{grain.name}_bars", struct_of(grain.schema, faults=STRING)
    )


def null_key_bars(store: Store, grain: Grain = DAILY) -> RunOutput:
    """Return the quarantine for bars with a null symbol or time."""
    return store.quarantine(f"keyless_{grain.name}_bars", grain.schema)


def validate_bars(
    store: Store, run: Run, bars: DataFrame, grain: Grain = DAILY
) -> None:
    """Split bars into `valid_bars` and `invalid_bars`; every row is written to exactly one of them."""
    quarantine = invalid_bars(store, grain)
    quarantine.write(run, with_failed_checks(bars, grain).filter("faults != ''"))
    valid_bars(store, grain).write(
        run, drop_invalid_bars(bars, quarantine.read_run(run), grain)
    )


def compact_bars(store: Store, run: Run, grain: Grain = DAILY) -> None:
    """Deduplicate the bar table by key and move rows with a null key column to `null_key_bars`.

    Loads never deduplicate, so duplicate and null-key rows accumulate. Only the affected dates are rewritten. An
    interrupted compaction is completed by the next call or the next load.
    """

    def compact(existing: DataFrame) -> DataFrame:
        null_key_rows = existing.filter(~filled(*grain.key)).withColumn(
            ACTION, lit(QUARANTINED)
        )
        return (
            deduplicate_bars(existing, grain)
            .withColumn(ACTION, lit(KEPT))
            .unionByName(null_key_rows)
        )

    table = store.bar_table(grain)
    dates = table.dates_of(find_invalid_keys(table.read(), grain))
    table.rewrite(
        run.id,
        dates,
        compact,
        set_aside=lambda df: null_key_bars(store, grain).replace(run, df),
    )
