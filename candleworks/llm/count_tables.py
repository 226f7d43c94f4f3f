"""Build hash-partitioned n-gram count tables and join them to the n-grams of a corpus.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would be several times larger than
the text. Instead, documents are packed into size-bounded blocks, with one row of n-grams per block and hash partition:

    pack_text_blocks -> explode_ngrams -+-> build_count_table -+
           |                            +----------------------+-> join_counts -+
           +--------------------------------------------------------------------+-> map_blocks

N-grams are pre-aggregated per block, which limits skew: even the most frequent n-gram adds at most one entry per block
to its partition. The number of partitions scales with the corpus size, which keeps partition sizes bounded.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from candleworks.llm.hashed_words import flatten_lists, to_list_array, iter_slices
from candleworks.llm.rows import select_keyed_texts
from candleworks.runtime import repartition_for_fan_out

# A task needs about 25 times this much memory. Larger blocks produce fewer, larger rows.
BLOCK_BYTES = 6 << 20


def pack_text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack consecutive `documents` into rows of about `block_bytes`, each with its size in `bytes` and a `block` ID.

    Block IDs depend on the partitioning, so write the result before using it.
    """

    def build_block(chunks: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        documents = pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])
        return pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
                "bytes": [size],
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, size = [], 0
        for batch in batches:
            for text_slice in iter_slices(batch["text"], max(1, block_bytes // 8)):
                chunk = batch[: len(text_slice)]
                batch = batch[len(text_slice) :]
                chunks.append(chunk)
                size += chunk.nbytes
                if size >= block_bytes:
                    yield build_block(chunks, size)
                    chunks, size = [], 0
        if chunks:
            yield build_block(chunks, size)

    schema = "documents array<struct<doc_id: long, text_hash: long, text: string>>, bytes long"
    return (
        select_keyed_texts(docs)
        .mapInArrow(pack, schema)
        .withColumn("block", monotonically_increasing_id())
    )


def estimate_num_partitions(blocks: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Estimate the number of hash partitions needed for each to hold about as many n-grams as a full block."""
    return (blocks.agg(F.sum("bytes")).first()[0] or 0) // block_bytes + 1


def explode_ngrams(
    blocks: DataFrame, ngrams_of: Callable[[pa.Array], np.ndarray], partitions: int
) -> DataFrame:
    """Return the distinct `ngrams` extracted by `ngrams_of`, with their `counts`, per `block` and hash `partition`.

    Partitions are hash ranges, so reading a block's rows in partition order yields its n-grams in ascending order.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch["block"], batch["documents"]):
                ngrams, counts = np.unique(
                    ngrams_of(documents.values.field("text")), return_counts=True
                )
                partition_ids, sizes = np.unique(
                    ((ngrams >> 32) * partitions) >> 32, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "partition": partition_ids.astype(np.int32),
                        "block": pa.repeat(block, len(partition_ids)),
                        "ngrams": to_list_array(ngrams, sizes),
                        "counts": to_list_array(counts.astype(np.int32), sizes),
                    }
                )

    schema = "partition int, block long, ngrams array<long>, counts array<int>"
    return repartition_for_fan_out(
        blocks.select("block", "documents").mapInArrow(explode, schema), "partition"
    )


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Return sorted `ngrams` and their total `counts` per hash `partition`, dropping those below `min_count`."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams, inverse_indices = np.unique(
            flatten_lists(rows["ngrams"]), return_inverse=True
        )
        counts = np.bincount(inverse_indices, flatten_lists(rows["counts"])).astype(
            np.int64
        )
        is_frequent = counts >= min_count
        size = [np.count_nonzero(is_frequent)]
        return pa.table(
            {
                "partition": rows["partition"][:1],
                "ngrams": to_list_array(ngrams[is_frequent], size),
                "counts": to_list_array(counts[is_frequent], size),
            }
        )

    return exploded.groupBy("partition").applyInArrow(
        sum_counts, "partition int, ngrams array<long>, counts array<long>"
    )


def join_counts(
    exploded: DataFrame, count_table: DataFrame, unlisted: int = 0
) -> DataFrame:
    """Left join n-grams to `count_table` to get `counts` per `block` and `partition`, defaulting to `unlisted`."""

    def lookup_counts(rows: pa.Table, partition_counts: pa.Table) -> pa.Table:
        indices = pc.index_in(
            flatten_lists(rows["ngrams"]),
            pa.array(flatten_lists(partition_counts["ngrams"])),
        )
        counts = (
            pa.array(flatten_lists(partition_counts["counts"]))
            .take(indices)
            .fill_null(unlisted)
        )
        sizes = np.asarray(pc.list_value_length(rows["ngrams"]))
        return rows.select(["block", "partition"]).append_column(
            "counts", to_list_array(np.asarray(counts), sizes)
        )

    cogrouped = exploded.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return cogrouped.applyInArrow(
        lookup_counts, "block long, partition int, counts array<long>"
    )


def join_self_counts(exploded: DataFrame) -> DataFrame:
    """Join a corpus to its own count table. The many singleton n-grams are omitted from the table and default to 1."""
    return join_counts(exploded, build_count_table(exploded, min_count=2), unlisted=1)


def map_blocks(
    blocks: DataFrame,
    counts: DataFrame,
    summarize: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `summarize` to each block's documents and its `join_counts` rows, sorted by partition."""

    def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        documents = pa.Table.from_struct_array(block["documents"][0].values)
        return summarize(documents, block_counts.sort_by("partition"))

    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
