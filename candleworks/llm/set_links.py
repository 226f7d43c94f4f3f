"""Exact verification of candidate sets without materializing a row per pair.

Each set belongs to a cluster (the `home` column), identified by its pivot set. Jaccard distance is a metric, so all
sets within half the maximum distance of the pivot link to each other. This core is only counted, never compared
pairwise, however many near-duplicates it holds. When only connected components are needed, the core radius doubles:
all sets that link to the pivot are connected through it.

For the remaining candidates, a cluster's members are split into blocks of bounded size (packs). Its external candidates
(guests) are also packed together, whichever cluster they come from: a large cluster has many of them and must not be
reread for each. A task compares a pair of packs (a tile) with one matrix product and returns one row per linked set,
with its link count and one edge that preserves connectivity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from candleworks.llm.hashed_words import flatten_lists
from candleworks.llm.scratch import Writer
from candleworks.operators.joins import join_summary
from candleworks.runtime import repartition_for_fan_out

_PACK_TOKENS = 1 << 17
_MATRIX_COLUMNS = 4096
_SET_COLUMNS = ("set_id", "n_shingles", "copies", "tokens")


def verify_candidate_links(
    sets: DataFrame,
    assignments: DataFrame,
    candidate_clusters: DataFrame,
    percent: int,
    count_links: bool,
    pack_sets: int,
    write: Writer,
) -> DataFrame:
    """Verify links within each cluster and to its external candidates, returning `set_id`, `leader` and `n_links`.

    Each set has `n_shingles` shingles, lists those shared with other sets in `tokens`, and represents `copies`
    documents. The set-to-leader edges give the same connected components as the links. A set's `n_links` values sum to
    the number of documents it links to only when `count_links` is true.
    """
    pivots = sets.selectExpr(
        "set_id AS home", "tokens AS pivot", "n_shingles AS pivot_shingles"
    )
    overlap = size(array_intersect("tokens", "pivot")).cast("long")
    if count_links:
        in_core = 200 * overlap >= (100 + percent) * (
            col("n_shingles") + size("pivot") - overlap
        )
    else:
        in_core = 100 * overlap >= percent * (
            col("n_shingles") + col("pivot_shingles") - overlap
        )
    clustered_sets = write(
        sets.join(assignments, "set_id")
        .join(pivots, "home")
        .select("home", in_core.alias("core"), *_SET_COLUMNS)
    )
    n_packs = ceil(
        greatest(count("*") / pack_sets, F.sum("n_shingles") / _PACK_TOKENS)
    ).alias("n_packs")
    pack_id = pmod(xxhash64("set_id"), "n_packs")
    members = collect_list(struct(*_SET_COLUMNS)).alias("members")
    cluster_stats = clustered_sets.groupBy("home", "core").agg(
        n_packs, F.min("set_id").alias("leader"), F.sum("copies").alias("documents")
    )
    sets_with_stats = join_summary(
        clustered_sets, write(cluster_stats), ["home", "core"]
    )
    packs = sets_with_stats.groupBy(
        "home", "core", (2 * pack_id + col("core").cast("int")).alias("pack")
    ).agg(members)

    external_sets = write(
        clustered_sets.select(*_SET_COLUMNS).join(candidate_clusters, "set_id")
    )
    external_with_stats = join_summary(
        external_sets, external_sets.groupBy("home").agg(n_packs), ["home"]
    )
    guest_packs = external_with_stats.groupBy("home", (-1 - pack_id).alias("pack")).agg(
        members
    )

    core_links = sets_with_stats.filter("core").selectExpr(
        "set_id", "leader", "documents - copies AS n_links"
    )
    tiles = _tiles(write(packs), write(guest_packs))
    return core_links.union(
        tiles.mapInArrow(partial(_verify_batches, percent=percent), core_links.schema)
    )


def _tiles(packs: DataFrame, guest_packs: DataFrame) -> DataFrame:
    """Pair packs as `one` and `other` (null for a self-comparison), covering each non-core candidate pair exactly once.

    Each pack is paired with the higher-numbered member packs of its cluster; `guest_packs` have negative ids, so they
    pair with all of them. Pairs are first built from ids alone, so a large cluster's packs are joined on their own
    keys. The id rows are tiny relative to the work they represent, so they are repartitioned regardless of size.
    """
    left_packs = packs.unionByName(guest_packs.withColumn("core", lit(False)))
    right_packs = packs.withColumnsRenamed(
        {name: f"other_{name}" for name in ("core", "pack", "members")}
    )
    tile_keys = (
        left_packs.drop("members")
        .join(right_packs.drop("other_members"), "home")
        .filter("pack < other_pack AND NOT (core AND other_core)")
        .drop("core", "other_core")
    )
    partial_tiles = repartition_for_fan_out(tile_keys, "home", "pack").join(
        left_packs, ["home", "pack"]
    )
    cross_tiles = repartition_for_fan_out(partial_tiles, "home", "other_pack").join(
        right_packs, ["home", "other_pack"]
    )
    self_tiles = packs.filter("NOT core AND size(members) > 1").selectExpr(
        "members AS one", "NULL AS other"
    )
    return self_tiles.union(cross_tiles.select("members", "other_members"))


def _verify_batches(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _verify_tile(one.values, other.values, percent)
            for one, other in zip(batch["one"], batch["other"])
        ]
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["set_id", "leader", "n_links"]
        )


def _verify_tile(
    one: pa.StructArray, other: pa.StructArray | None, percent: int
) -> np.ndarray:
    """Return three rows: each linked set's id, its minimum reachable id in this tile, and its linked document count."""
    members = one if other is None else pa.concat_arrays([one, other])
    set_ids, sizes, copies = (
        members.field(name).to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    overlaps = np.zeros((len(members), len(members)), np.int64)
    if other is None:
        overlaps += np.triu(
            _count_overlaps(one.field("tokens"), one.field("tokens")), 1
        )
    else:
        overlaps[: len(one), len(one) :] = _count_overlaps(
            one.field("tokens"), other.field("tokens")
        )
    overlaps = overlaps + overlaps.T
    adjacency = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)

    component_ids, previous_ids = set_ids, None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, component_ids[:, None]).min(axis=1),
            component_ids,
        )
    return np.stack([set_ids, component_ids, adjacency @ copies])[
        :, adjacency.any(axis=1)
    ]


def _count_overlaps(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """Count the tokens that each set in `one` shares with each set in `other`."""
    left = flatten_lists(one)
    right = flatten_lists(other)
    vocabulary, columns = np.unique(np.concatenate([left, right]), return_inverse=True)
    sizes = np.concatenate([pc.list_value_length(one), pc.list_value_length(other)])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    overlaps = np.zeros((len(one), len(other)), np.int64)
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, len(vocabulary) - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: len(one)] @ incidence[len(one) :].T).astype(np.int64)
    return overlaps
