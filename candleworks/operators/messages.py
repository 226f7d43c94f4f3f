"""Render alerts as HTML messages. Delivery is handled by the outbox consumer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    replace,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from candleworks.operators.alerts import alert_status, is_at_or_below_floor
from candleworks.operators.joins import join_summary
from candleworks.operators.numbering import number_rows
from candleworks.runtime import checkpoint_to_shared_folder, repartition_for_fan_out
from candleworks.schemas import LONG, STRING, SYMBOL, struct_of

# The subject, introduction and table headings that recipients see.
ALERT_SUBJECT = "ALERTA PICOS DE VALORES"
ALERT_INTRO = (
    "<p>La siguiente tabla contiene los instrumentos con picos en sus precios:</p>"
)
ALERT_HEADINGS = ("Event_Date", "Exchange_Symbol", "Close_Price", "Status")

MESSAGE_ROW_SCHEMA = struct_of(
    alert_no=LONG, subject=STRING, html=STRING, n_alerts=LONG
)
DIGEST_SCHEMA = struct_of(config_id=LONG, subject=STRING, body=STRING, n_alerts=LONG)

_HTML_HEADER = f"{ALERT_INTRO}<table><tr>{''.join(f'<th>{heading}</th>' for heading in ALERT_HEADINGS)}</tr>"
_HTML_FOOTER = "</table>"
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_CELLS_FORMAT = "<td>%s</td><td>%s</td><td>%.4f</td>"


def render_alert_html() -> Column:
    """Render an alert as an HTML table row."""
    return _render_table_row(
        _render_cells(col("event_date"), col(SYMBOL), col("close_price")), col("status")
    ).alias("html")


def build_message_rows(
    alerts: DataFrame, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Build `MESSAGE_ROW_SCHEMA` rows for a single message, or for one message in each `per` group.

    A message is split across rows so that its length is unbounded: the body is their `html` in `alert_no` order.
    Alerts must already have an `html` column. They keep their other columns and are numbered from 1 by `order`, between
    a header row and a footer row. Only those two rows have `n_alerts` set. Empty input produces no rows.
    """
    numbered_alerts = number_rows(alerts, [*per, *order], "alert_no")
    totals = numbered_alerts.groupBy(*per).agg(
        count("*").alias("n_alerts"), (F.min("alert_no") - 1).alias("earlier")
    )
    header_footer_expr = stack(
        lit(2), expr("0L"), lit(_HTML_HEADER), col("n_alerts") + 1, lit(_HTML_FOOTER)
    )
    header_footer_rows = totals.filter("n_alerts > 0").select(
        *per, "n_alerts", header_footer_expr.alias("alert_no", "html")
    )
    if per:
        numbered_alerts = join_summary(
            numbered_alerts, totals.drop("n_alerts"), per
        ).withColumn("alert_no", expr("alert_no - earlier"))
    message_rows = numbered_alerts.drop("earlier").unionByName(
        header_footer_rows, allowMissingColumns=True
    )
    return message_rows.withColumn("subject", lit(ALERT_SUBJECT))


def filter_alert_rows(message_rows: DataFrame) -> DataFrame:
    """Return the alert rows from the output of `build_message_rows`, dropping headers and footers."""
    return message_rows.filter("n_alerts IS NULL").drop("n_alerts")


def build_config_digests(
    bars: DataFrame,
    config_rules: DataFrame,
    n_salts: int = 64,
    block_closes: int = 1024,
) -> DataFrame:
    """Build one digest per configuration with floor alerts, sorted by rule position, date (nulls last) and close.

    A hot symbol has many rules and may have many bars, so a row-level join would explode. Instead, each rule builds its
    message sections by filtering the symbol's arrays of at most `block_closes` closes, and each symbol's rules are
    salted across `n_salts` tasks. Neither parameter affects the result.
    """
    salt = pmod(xxhash64("config_id"), lit(n_salts))
    salted_rules = checkpoint_to_shared_folder(
        config_rules.filter("watched AND NOT isnan(min_price)").withColumn("salt", salt)
    )
    alerts = F.filter("closes", lambda bar: bar["close_price"] <= col("min_price"))

    def render_bar_rows(bar: Column) -> Column:
        return repeat(
            _render_table_row(bar["cells"], alert_status(bar["close_price"])),
            bar["copies"].cast("int"),
        )

    section_html = array_join(transform("alerts", render_bar_rows), "").alias("text")
    sections = (
        repartition_for_fan_out(salted_rules, SYMBOL, "salt")
        .join(
            _build_alert_close_blocks(bars, salted_rules, block_closes),
            [SYMBOL, "salt"],
        )
        .filter("lowest_close <= min_price")
        .withColumn("alerts", alerts)
        .select(
            "config_id",
            struct("rule_pos", "block", section_html).alias("section"),
            expr("aggregate(alerts, 0L, (n, bar) -> n + bar.copies) AS n_alerts"),
        )
    )
    digests = sections.groupBy("config_id").agg(
        sort_array(collect_list("section")).alias("sections"),
        F.sum("n_alerts").alias("n_alerts"),
    )
    body = concat(lit(_HTML_HEADER), array_join("sections.text", ""), lit(_HTML_FOOTER))
    return digests.withColumns({"subject": lit(ALERT_SUBJECT), "body": body}).select(
        DIGEST_SCHEMA.names
    )


def _build_alert_close_blocks(
    bars: DataFrame, salted_rules: DataFrame, block_closes: int
) -> DataFrame:
    """Group each symbol's distinct closes at or below any of its floors into sorted blocks.

    Each close is rendered once, then the blocks are replicated for every salt used by the symbol's rules.
    """
    rule_summary = salted_rules.groupBy(SYMBOL).agg(
        F.max("min_price").alias("min_price"), collect_set("salt").alias("salts")
    )
    closes = bars.groupBy(SYMBOL, "event_date", "close_price").agg(
        count("*").alias("copies")
    )
    alert_closes = join_summary(closes, rule_summary, [SYMBOL]).filter(
        is_at_or_below_floor()
    )
    sorted_closes = alert_closes.orderBy(
        SYMBOL, asc_nulls_last("event_date"), "close_price"
    )
    indexed_closes = checkpoint_to_shared_folder(
        sorted_closes.withColumn("place", monotonically_increasing_id())
    )
    cells = _render_cells(col("event_date"), col(SYMBOL), col("close_price")).alias(
        "cells"
    )
    blocks = indexed_closes.groupBy(
        SYMBOL, expr(f"place div {block_closes} AS block")
    ).agg(
        sort_array(collect_list(struct("place", "close_price", "copies", cells))).alias(
            "closes"
        ),
        F.min("close_price").alias("lowest_close"),
        first("salts").alias("salts"),
    )
    return blocks.withColumn("salt", explode("salts")).drop("salts")


def _render_cells(event_date: Column, symbol: Column, close_price: Column) -> Column:
    for character, entity in _HTML_ESCAPES.items():
        symbol = replace(symbol, lit(character), lit(entity))
    return format_string(
        _CELLS_FORMAT, coalesce(event_date.cast("string"), lit("")), symbol, close_price
    )


def _render_table_row(cells: Column, status: Column) -> Column:
    return concat(lit("<tr>"), cells, lit("<td>"), status, lit("</td></tr>"))
