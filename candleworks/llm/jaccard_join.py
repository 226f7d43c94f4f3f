"""Exact Jaccard similarity self-join of documents on their word shingles, with no false negatives.

1. Count shingles across the corpus. A document whose prefix contains only shingles unique to it cannot match.
2. Shingles unique to one document never contribute to an overlap, so documents of equal size that agree on all other
   shingles (e.g. duplicates or templated text) are deduplicated into one set, indexed by the `prefixes` signatures.
3. Sets that share a signature are candidates, but near-duplicates share hundreds, so enumerating pairs is too costly.
   Each set is instead bucketed by its most frequent signature and probes larger buckets containing any of its others.
4. `set_links` verifies the members and probes of each bucket, and the verified links form connected components.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from candleworks.llm import count_tables, prefixes
from candleworks.llm.hashed_words import (
    sizes_to_offsets,
    flatten_lists,
    hash_words,
    to_list_array,
    mix64,
)
from candleworks.llm.rows import ROW_KEY, drop_by_row_key
from candleworks.llm.scratch import Writer, working_tables, materialize
from candleworks.llm.set_links import verify_candidate_links
from candleworks.operators.components import connected_components
from candleworks.operators.joins import join_summary

# Document frequency thresholds: shingles above the first are indexed in pairs, and above the second in triples.
CLASS_LIMITS = (16, 1024)

_PROFILE_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, tokens array<long>, widths array<tinyint>"


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = True,
    class_limits: Sequence[int] = CLASS_LIMITS,
    pack_sets: int = 256,
    block_bytes: int = count_tables.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `ROW_KEY`, `n_shingles`, `component_id` (the minimum id in its component) and `n_links`.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least `percent`. Words are split on
    whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter than `shingle_words` is a
    single shingle; a null or blank text has no shingles or links. Duplicate texts and rows link to each other. A null
    id is the `component_id` only if the component has no other id. Other columns are ignored, and empty input returns
    an empty result.

    Disabling `count_links` omits `n_links` and finds the same components with fewer comparisons in large, loosely
    connected clusters. The last three parameters affect only performance, never the result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    with working_tables(docs.sparkSession) as write:
        with working_tables(docs.sparkSession) as write_temp:
            blocks = write_temp(count_tables.pack_text_blocks(docs, block_bytes))
            num_partitions = count_tables.estimate_num_partitions(blocks, block_bytes)
            exploded = count_tables.explode_ngrams(
                blocks,
                partial(_extract_document_shingles, n=shingle_words),
                num_partitions,
            )
            frequencies = write_temp(count_tables.join_self_counts(exploded))
            profile_fn = partial(
                _build_profiles,
                n=shingle_words,
                percent=percent,
                class_limits=sorted(class_limits),
            )
            profiles = write(
                count_tables.map_blocks(
                    blocks, frequencies, profile_fn, _PROFILE_SCHEMA
                )
            )
        sets = write(_deduplicate_sets(profiles, percent))
        index = write(
            _build_signature_index(sets, percent, widest=len(class_limits) + 1)
        )
        links = write(
            verify_candidate_links(
                sets,
                *_assign_buckets_and_probes(index, write),
                percent,
                count_links,
                pack_sets,
                write,
            )
        )
        result = _expand_to_documents(profiles, sets, links, write)
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the minimum id in each `find_similar_documents` component, preserving all columns.

    Rows with no words are always kept, as are all rows tied for a component's minimum id.
    """
    components = find_similar_documents(docs, shingle_words, percent, count_links=False)
    return drop_by_row_key(docs, components.filter("NOT doc_id <=> component_id"))


def _build_shingle_sets(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, plus the text index and shingle index of each distinct (text, shingle)."""
    words = hash_words(texts)
    doc_indices = words.owners()
    is_complete = words.positions() >= np.minimum(n, words.sizes)[doc_indices] - 1
    shingles, shingle_indices = np.unique(
        words.ngrams(n)[is_complete], return_inverse=True
    )
    packed_pairs = np.sort(doc_indices[is_complete] << 32 | shingle_indices)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return shingles, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _extract_document_shingles(texts: pa.Array, n: int) -> np.ndarray:
    shingles, _, shingle_indices = _build_shingle_sets(texts, n)
    return shingles[shingle_indices]


def _build_profiles(
    documents: pa.Table,
    joined: pa.Table,
    n: int,
    percent: int,
    class_limits: Sequence[int],
) -> pa.Table:
    """Return each document's set size and, for match candidates, the set digest and shared tokens (rarest first)."""
    shingles, doc_indices, shingle_indices = _build_shingle_sets(
        documents["text"].combine_chunks(), n
    )
    tokens = shingles[shingle_indices]
    frequencies = flatten_lists(joined["counts"])[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(documents))
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=len(documents))
    is_candidate = (sizes > 0) & (shared_counts >= prefixes.min_overlap(sizes, percent))
    selected = np.flatnonzero(is_candidate[doc_indices] & (frequencies > 1))
    selected = selected[np.lexsort((frequencies[selected], doc_indices[selected]))]
    widths = 1 + np.searchsorted(class_limits, frequencies[selected])
    return pa.table(
        {
            **{name: documents[name] for name in ROW_KEY},
            "n_shingles": sizes,
            "digest": pc.if_else(
                is_candidate,
                _compute_set_digests(tokens * (frequencies > 1), sizes),
                None,
            ),
            "tokens": to_list_array(tokens[selected], shared_counts * is_candidate),
            "widths": to_list_array(
                widths.astype(np.int8), shared_counts * is_candidate
            ),
        }
    )


def _compute_set_digests(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest per set from the sums of two different 64-bit hashes of its tokens."""
    sums = np.zeros((len(sizes), 2), np.uint64)
    for half, hashes in enumerate((mix64(tokens), mix64(~tokens))):
        sums[sizes > 0, half] = np.add.reduceat(
            hashes, sizes_to_offsets(sizes)[:-1][sizes > 0]
        )
    return pa.array([pair.tobytes() for pair in sums], pa.binary())


def _deduplicate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Deduplicate by digest. A set's `copies` overlap only in its tokens, so `inner_links` counts all others or none."""
    by_digest = profiles.filter("digest IS NOT NULL").groupBy("digest")
    shared_columns = [
        first(name).alias(name) for name in ("n_shingles", "tokens", "widths")
    ]
    summary = by_digest.agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id"), *shared_columns
    )
    inner_links = expr(
        f"if(100L * size(tokens) >= {percent} * (2 * n_shingles - size(tokens)), copies - 1, 0)"
    )
    return summary.withColumns(
        {"inner_links": inner_links, "set_id": monotonically_increasing_id()}
    )


def _build_signature_index(sets: DataFrame, percent: int, widest: int) -> DataFrame:
    @arrow_udf("array<long>")
    def signatures_udf(sizes: pa.Array, tokens: pa.Array, widths: pa.Array) -> pa.Array:
        signature_arrays = [
            prefixes.compute_signatures(
                size,
                set_tokens.values.to_numpy().view(np.uint64),
                set_widths.values.to_numpy(),
                percent,
                widest,
            )
            for size, set_tokens, set_widths in zip(sizes.to_pylist(), tokens, widths)
        ]
        return to_list_array(
            np.concatenate(signature_arrays),
            [len(signatures) for signatures in signature_arrays],
        )

    return sets.select(
        "set_id",
        explode(signatures_udf("n_shingles", "tokens", "widths")).alias("signature"),
    )


def _assign_buckets_and_probes(
    index: DataFrame, write: Writer
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket (`home`) of each set with a shared signature, and the buckets each set must probe.

    A set probes every larger bucket with a member that shares one of its signatures. Size ties are broken by bucket
    id, so for two candidates in different buckets exactly one probes the other's bucket.
    """
    signature_stats = index.groupBy("signature").agg(
        count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    shared = write(
        join_summary(index, signature_stats.filter("holders > 1"), ["signature"])
    )
    assignments = write(
        shared.groupBy("set_id").agg(
            expr("min_by(first_holder, (-holders, first_holder)) AS home")
        )
    )
    bucket_sizes = assignments.groupBy("home").agg(count("*").alias("size"))
    set_signatures = shared.join(
        join_summary(assignments, bucket_sizes, ["home"]), "set_id"
    )
    bucket_signatures = set_signatures.selectExpr(
        "signature", "home AS host", "size AS host_size"
    ).distinct()
    probes = set_signatures.join(bucket_signatures, "signature").filter(
        "size < host_size OR size = host_size AND home < host"
    )
    return assignments, probes.selectExpr("set_id", "host AS home").distinct()


def _expand_to_documents(
    profiles: DataFrame, sets: DataFrame, links: DataFrame, write: Writer
) -> DataFrame:
    totals = write(
        links.groupBy("set_id").agg(
            F.min("leader").alias("first"), F.sum("n_links").alias("n_links")
        )
    )
    # Each set needs an edge to only one leader. Its other leaders connect to that one through edges many sets share.
    edges = links.join(totals, "set_id").selectExpr(
        "if(leader = first, set_id, leader) AS node", "first"
    )
    roots = connected_components(write(edges.filter("node != first").distinct()))
    set_roots = (
        sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(totals, "set_id", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(root, set_id) AS root",
            "nvl(n_links, 0) + inner_links AS n_links",
        )
    )
    set_components = join_summary(
        set_roots,
        set_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    # Documents in the same set have the same matches, so a single link connects them all.
    component_expr = "if(n_links > 0, component_id, doc_id) AS component_id"
    candidate_docs = profiles.join(set_components, "digest").selectExpr(
        *ROW_KEY, "n_shingles", component_expr, "n_links"
    )
    return candidate_docs.union(
        profiles.filter("digest IS NULL").select(
            *ROW_KEY, "n_shingles", "doc_id", lit(0)
        )
    )
