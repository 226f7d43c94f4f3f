"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.sql import get_equivalent_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    "name", ["exact_dedup", "line_dedup", "jaccard_join", "decontamination"]
)
def test_query_matches_equivalent_sql(spark, sample_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{sample_tables}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(get_equivalent_sql(name)))
    assert_same_table(getattr(queries, name)(spark, sample_tables).toArrow(), expected)


def test_pii_counts_and_digest_match_base_spans(spark, sample_tables):
    kinds = ("email", "ip", "card", "phone")
    rows = queries.personal_data(spark, sample_tables).collect()
    for row in rows:
        base_spans = [
            span for span in row.spans.split(",") if span.partition(":")[0] in kinds
        ]
        assert (
            hashlib.sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256
        )
        assert Counter(span.partition(":")[0] for span in base_spans) == Counter(
            {kind: row[f"n_{kind}"] for kind in kinds}
        )
    assert 0 < sum(bool(row.spans) for row in rows) < len(rows) / 10


def test_source_mix_meets_every_target_within_tolerance(spark, sample_tables):
    ratios_df = (
        queries.source_mix(spark, sample_tables)
        .groupBy("source")
        .agg(F.sum("taken") / F.max("target"))
    )
    assert [ratio for _, ratio in ratios_df.collect()] == pytest.approx(
        [1] * 20, abs=0.005
    )
