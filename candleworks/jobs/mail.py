"""Message outboxes and a combined view of them for a mailer to consume. This module does not send email."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from candleworks.operators.alerts import ALERT_COLUMNS, ALERT_SCHEMA
from candleworks.operators.messages import (
    DIGEST_SCHEMA,
    MESSAGE_ROW_SCHEMA,
    render_alert_html,
    build_message_rows,
)
from candleworks.schemas import DATE, INT, LONG, struct_of
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store

# Alerts are sorted by rule position, then in the order the provider returned the bars.
ALERT_ORDER = ("rule_pos", "response_id", "bar_pos")


def alert_outbox(store: Store) -> RunOutput:
    """Return the outbox that holds one message per daily run or micro-batch with alerts."""
    return store.outbox("alert_messages", struct_of(MESSAGE_ROW_SCHEMA, ALERT_SCHEMA))


def run_message_outbox(store: Store) -> DatePartitionedTable:
    """Return the outbox that holds one message per run date, which a stream extends as late responses arrive."""
    schema = struct_of(
        MESSAGE_ROW_SCHEMA, run_date=DATE, rule_pos=LONG, response_id=LONG, bar_pos=INT
    )
    return store.dated_outbox("run_messages", schema, "run_date")


def digest_outbox(store: Store) -> RunOutput:
    """Return the outbox that holds one digest per run and user configuration with alerts."""
    return store.outbox("digests", DIGEST_SCHEMA)


def enqueue_alerts(
    store: Store, run: Run, alerts: DataFrame, order: Sequence[str] = ALERT_ORDER
) -> None:
    """Write the alerts to the outbox as the run's message, unless a previous attempt already did."""
    outbox = alert_outbox(store)
    if not outbox.has(run):
        outbox.write(
            run,
            build_message_rows(
                alerts.select(
                    *dict.fromkeys([*ALERT_COLUMNS, *order]), render_alert_html()
                ),
                order,
            ),
        )


def get_outgoing_messages(store: Store) -> DataFrame:
    """Return one row per alert, digest or status message, with a stable `message_id`, `subject` and `n_alerts`."""
    return (
        _read_message_parts(store)
        .filter("part_no = 0")
        .select("message_id", "subject", "n_alerts")
    )


def get_message_bodies(store: Store) -> DataFrame:
    """Return the body parts for `get_outgoing_messages`. Concatenate `html` per `message_id` in `part_no` order."""
    return _read_message_parts(store).select("message_id", "part_no", "html")


def _read_message_parts(store: Store) -> DataFrame:
    part_cols = ("alert_no", "subject", "html", "n_alerts")
    sources = (
        alert_outbox(store).read().selectExpr("run_id || '/alerts'", *part_cols),
        run_message_outbox(store)
        .read()
        .selectExpr("'run/' || run_date || '/alerts'", *part_cols),
        digest_outbox(store)
        .read()
        .selectExpr(
            "run_id || '/digest/' || config_id", "0", "subject", "body", "n_alerts"
        ),
        store.run_log.read().selectExpr(
            "concat_ws('/', run_id, step, logged_at)", "0", "subject", "body", "0"
        ),
    )
    return reduce(DataFrame.union, sources).toDF(
        "message_id", "part_no", "subject", "html", "n_alerts"
    )
