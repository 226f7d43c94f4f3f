"""Index of repeated lines that supports inserts and deletes, using sharded cuckoo filters backed by exact tables."""

from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from candleworks.llm.cuckoo import CuckooFilter
from candleworks.llm.rows import join_null_safe
from candleworks.llm.scratch import materialize
from candleworks.runtime import create_empty_df
from candleworks.sinks.files import Folder

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, n_docs long, keeper long",
    "filters": "shard int, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Tracks line keys that occur in at least `min_docs` documents, and the largest document id (`keeper`) for each.

    `references` holds the distinct (key, document) pairs and `counts` aggregates them by key. `filters` holds one
    cuckoo filter per shard containing only repeated keys, which short-circuits most lookups. The exact counts are used
    to decide when to insert or delete filter keys, eliminate false positives, and rebuild filters that overflow.

    The index is immutable: `insert` and `delete` return a new one, and a failed update leaves the original intact.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 5, shards: int | None = None
    ) -> Self:
        """Create an empty index. Tasks process one shard at a time; the default is one shard per shuffle partition."""
        shards = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            if shards is None
            else shards
        )
        if min(min_docs, shards) < 1:
            raise ValueError("min_docs and shards must be at least 1")
        tables = {
            name: create_empty_df(spark, StructType.fromDDL(schema))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_docs=min_docs, shards=shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        options = Folder(spark, path).read_note("options.json")
        if options is None:
            raise FileNotFoundError(f"{path} holds no completely saved line index")
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **options)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        for name in _TABLE_SCHEMAS:
            materialize(getattr(self, name), f"{path}/{name}")
        options = {"min_docs": self.min_docs, "shards": self.shards}
        Folder(self.counts.sparkSession, path).write_note("options.json", options)

    def insert(self, lines: DataFrame) -> Self:
        """Return a new index with the (`key`, `doc_id`) pairs in `lines` added. Existing pairs are ignored."""
        pairs = lines.select("key", "doc_id").distinct()
        new_pairs = materialize(
            join_null_safe(pairs, self.references, pairs.columns, "left_anti")
        )
        return self._with(
            self.references.union(new_pairs),
            _merge_counts(self.counts.union(_to_unit_counts(new_pairs))),
        )

    def delete(self, docs: DataFrame) -> Self:
        """Return a new index as if the given `doc_id`s had never been inserted. Unknown ids are ignored."""
        ids = docs.select("doc_id").distinct()
        affected_keys = materialize(
            join_null_safe(self.references, ids, ["doc_id"], "left_semi")
            .select("key")
            .distinct()
        )
        remaining = materialize(
            join_null_safe(self.references, ids, ["doc_id"], "left_anti")
        )
        updated_counts = _merge_counts(
            _to_unit_counts(remaining.join(affected_keys, "key", "left_semi"))
        )
        return self._with(
            remaining,
            self.counts.join(affected_keys, "key", "left_anti").union(updated_counts),
        )

    def repeated_among(self, lines: DataFrame) -> DataFrame:
        """Return `key` and `keeper` for each key in `lines` that the index marks as repeated."""
        cogrouped = self._by_shard(lines.select("key").distinct()).cogroup(
            self.filters.groupBy("shard")
        )
        return (
            cogrouped.applyInArrow(_probe_filter, "key binary")
            .join(self._repeated(self.counts), "key")
            .drop("n_docs")
        )

    def _with(self, references: DataFrame, counts: DataFrame) -> Self:
        counts = materialize(counts)
        current_keys, previous_keys = (
            self._repeated(table).select("key") for table in (counts, self.counts)
        )
        inserts = current_keys.join(previous_keys, "key", "left_anti").withColumn(
            "enters", lit(True)
        )
        deletes = previous_keys.join(current_keys, "key", "left_anti").withColumn(
            "enters", lit(False)
        )
        changes = self._by_shard(inserts.union(deletes)).cogroup(
            self.filters.groupBy("shard")
        )
        filters = materialize(
            changes.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        overflowed = filters.filter("filter IS NULL")
        if not overflowed.isEmpty():
            keys = (
                self._sharded(current_keys)
                .join(overflowed, "shard", "left_semi")
                .groupBy("shard")
            )
            rebuilt = keys.applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"])
            filters = materialize(filters.filter("filter IS NOT NULL").union(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.min_docs)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumns(
            {"shard": pmod(F.hash("key"), lit(self.shards)), "hash": xxhash64("key")}
        )

    def _by_shard(self, keys: DataFrame) -> GroupedData:
        return self._sharded(keys).groupBy("shard")


def _to_unit_counts(references: DataFrame) -> DataFrame:
    return references.selectExpr("key", "1L AS n_docs", "doc_id AS keeper")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )


def _to_filter_row(keys: pa.Table, stored: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1], "filter": pa.array([stored], pa.binary())}
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return _to_filter_row(
        keys, CuckooFilter.holding(keys["hash"].to_numpy()).to_bytes()
    )


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. The returned `filter` is null on overflow."""
    if not len(changes) or not len(stored):
        return stored if len(stored) else _build_filter(changes)
    hashes = changes["hash"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo = CuckooFilter(stored["filter"][0].as_py())
    cuckoo.delete(hashes[~is_insert])
    return _to_filter_row(
        changes, cuckoo.to_bytes() if cuckoo.insert(hashes[is_insert]) else None
    )


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(keys) or not len(stored):
        return keys.select(["key"])[:0]
    return keys.select(["key"]).filter(
        CuckooFilter(stored["filter"][0].as_py()).contains(keys["hash"].to_numpy())
    )
