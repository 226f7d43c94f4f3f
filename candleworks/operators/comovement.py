"""Locality-sensitive hashing (LSH) to find symbols with highly correlated daily returns without comparing all pairs.

The correlation of two centred, L2-normalized return vectors is their dot product. Random hyperplanes then hash similar
vectors to the same bucket (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). The number of
buckets grows with the number of symbols, and tasks emit only pairs that pass the exact correlation check.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    expr,
    pmod,
    posexplode_outer,
    size,
    sqrt,
    var_pop,
    xxhash64,
)

from candleworks.functions.times import is_weekend
from candleworks.operators.joins import join_summary
from candleworks.operators.series import compute_daily_returns, collect_sorted_entries
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.schemas import SYMBOL

_SYMBOLS_PER_BUCKET = 256
_MIN_BITS_PER_BAND = 4


def find_correlated_pairs(
    series: DataFrame,
    first_date: date,
    last_date: date,
    min_correlation: float = 0.9,
    miss_rate: float = 0.002,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return correlated pairs and their exact correlation, among symbols with a close on every weekday of the period.

    `miss_rate` is the false negative rate at exactly `min_correlation`; more correlated pairs are missed less often.
    Buckets with more than `block_size` symbols are split into blocks, and each task compares a pair of blocks.
    """
    vectors = checkpoint_to_shared_folder(
        _compute_normalized_returns(series, first_date, last_date)
    )
    n_bits, n_bands = choose_lsh_params(vectors.count(), min_correlation, miss_rate)

    @arrow_udf("array<int>")
    def hash_to_buckets(vector_batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(vector_batch)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (n_bands, matrix.shape[1], n_bits)
        )
        buckets = np.column_stack(
            [(matrix @ band > 0) @ (1 << np.arange(n_bits)) for band in hyperplanes]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * n_bands, buckets.ravel().astype(np.int32)
        )

    def verify_candidate_pairs(tile: pa.Table) -> pa.Table:
        matrix, buckets = (
            _to_matrix(tile[name].combine_chunks()) for name in ("vector", "buckets")
        )
        blocks = tile["block"].to_numpy()
        band = tile["band"][0].as_py()
        correlation = matrix @ matrix.T
        pair_mask = np.triu(correlation >= min_correlation, 1)
        if tile["low_block"][0] != tile["high_block"][0]:
            pair_mask &= blocks[:, None] != blocks
        # Deduplicate pairs that collide in several bands by emitting them only from the first.
        for earlier_buckets in buckets.T[:band]:
            pair_mask &= earlier_buckets[:, None] != earlier_buckets
        left, right = np.nonzero(pair_mask)
        return pa.table(
            {
                "one": tile[SYMBOL].take(left),
                "other": tile[SYMBOL].take(right),
                "dot": correlation[pair_mask],
            }
        )

    bucketed_vectors = vectors.withColumn("buckets", hash_to_buckets("vector")).select(
        "*", posexplode_outer("buckets").alias("band", "bucket")
    )
    return (
        _tiles(bucketed_vectors, block_size)
        .groupBy("band", "bucket", "low_block", "high_block")
        .applyInArrow(verify_candidate_pairs, "one string, other string, dot double")
        .selectExpr(
            "least(one, other) AS symbol_a",
            "greatest(one, other) AS symbol_b",
            "least(dot, 1) AS correlation",
        )
    )


def choose_lsh_params(
    n_symbols: int, min_correlation: float, miss_rate: float
) -> tuple[int, int]:
    """Choose enough bits per band to keep buckets small and enough bands to meet `miss_rate` at `min_correlation`."""
    if not (0 < min_correlation < 1 and 0 < miss_rate < 1):
        raise ValueError("min_correlation and miss_rate must lie between 0 and 1")
    n_bits = max(_MIN_BITS_PER_BAND, (n_symbols // _SYMBOLS_PER_BUCKET).bit_length())
    collision_prob = (1 - math.acos(min_correlation) / math.pi) ** n_bits
    return n_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _compute_normalized_returns(
    series: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute centred, L2-normalized return vectors for symbols with data for every weekday and non-zero variance."""
    n_returns = int(np.busday_count(first_date, np.datetime64(last_date) + 1)) - 1
    event_date = col("event_date")
    return (
        compute_daily_returns(
            series.filter(
                event_date.between(first_date, last_date) & ~is_weekend(event_date)
            )
        )
        .groupBy(SYMBOL)
        .agg(
            collect_sorted_entries("daily_return").alias("entries"),
            avg("daily_return").alias("mean"),
            sqrt(var_pop("daily_return") * n_returns).alias("length"),
        )
        .filter((size("entries") == n_returns) & (col("length") > 0))
        .selectExpr(
            SYMBOL,
            "transform(entries, entry -> (entry.daily_return - mean) / length) AS vector",
        )
    )


def _tiles(bucketed_vectors: DataFrame, block_size: int) -> DataFrame:
    """Assign each row a `block` within its bucket and replicate it for every block pair that includes that block."""
    oversized_buckets = (
        bucketed_vectors.groupBy("band", "bucket")
        .agg(ceil(count("*") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    return (
        join_summary(bucketed_vectors, oversized_buckets, ["band", "bucket"], "left")
        .fillna(1, ["n_blocks"])
        .withColumn("block", pmod(xxhash64(SYMBOL), "n_blocks"))
        .withColumn("partner", expr("explode(sequence(0, n_blocks - 1))"))
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _to_matrix(equal_length_lists: pa.Array) -> np.ndarray:
    return np.asarray(equal_length_lists.flatten()).reshape(len(equal_length_lists), -1)
