"""Prefix filtering with token combinations: any two sufficiently similar sets share at least one signature.

See Wang et al., "Local similarity search for unstructured text", 2016. Tokens are ordered from rare to frequent and
grouped into classes by frequency. A class of width k is indexed by combinations of k tokens, which are far more
selective than single tokens. To limit the number of combinations, each class is hash-partitioned into buckets (lanes)
and combinations are formed only within a lane.

A set that shares no combination with a lane holding p prefix tokens lacks at least p - k + 1 of them. The prefix is
extended until these guaranteed mismatches exceed what the similarity threshold allows, so no similar pair is missed.
"""

import numpy as np

from candleworks.llm.hashed_words import positions_within_runs, mix64


def min_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the minimum number of tokens that a set of this size must share with any similar set."""
    return -(-size * percent // 100)


def compute_signatures(
    size: int, tokens: np.ndarray, widths: np.ndarray, percent: int, max_width: int
) -> np.ndarray:
    """Compute the signatures of a set of `size` tokens for a Jaccard similarity threshold of `percent` / 100.

    `tokens` holds those that also occur in other sets, rarest first, and `widths` their classes, from 1 to `max_width`.
    The remaining tokens are unique to this set: they come first in the prefix but cannot match, so are not indexed.
    """
    overlap = min_overlap(size, percent)
    required_mismatches = len(tokens) - overlap + 1
    # Both sets of a pair must use the same lane count, based on the smaller set's size rounded down to a power of two.
    levels = (
        range(overlap.bit_length() - 1, size.bit_length())
        if required_mismatches > 0
        else ()
    )
    signatures = [tokens[:0]]
    for num_lanes in {
        _choose_num_lanes(1 << level, percent, max_width) for level in levels
    }:
        signatures += (
            _prefix_signatures(tokens, widths, required_mismatches, num_lanes)
            if num_lanes
            else [tokens[:required_mismatches]]
        )
    return np.unique(np.concatenate(signatures))


def _choose_num_lanes(size: int, percent: int, max_width: int) -> int:
    """Choose a count so the lanes' first k - 1 tokens, which guarantee no mismatch, total at most half the overlap."""
    return size * percent // (100 * max(2, max_width * (max_width - 1)))


def _prefix_signatures(
    tokens: np.ndarray, widths: np.ndarray, required_mismatches: int, num_lanes: int
) -> list[np.ndarray]:
    lane_ids = widths.astype(np.int64) * num_lanes + (tokens % num_lanes).astype(
        np.int64
    )
    lane_order = np.argsort(lane_ids, kind="stable")
    lane_ranks = np.empty_like(lane_order)
    lane_ranks[lane_order] = positions_within_runs(np.bincount(lane_ids))
    prefix_end = np.searchsorted(
        np.cumsum(lane_ranks >= widths - 1), required_mismatches
    )
    prefix = lane_order[lane_order <= prefix_end]
    classes = (
        (width, prefix[widths[prefix] == width]) for width in np.unique(widths[prefix])
    )
    return [
        _hash_combinations(tokens[indices], lane_ranks[indices], width)
        for width, indices in classes
    ]


def _hash_combinations(
    tokens: np.ndarray, lane_ranks: np.ndarray, width: int
) -> np.ndarray:
    """Hash every `width`-token combination in each lane. `tokens` must be grouped by lane, in `lane_ranks` order."""
    hashes = tokens
    first_indices = np.arange(len(tokens))
    for _ in range(width - 1):
        num_choices = lane_ranks[first_indices]
        first_indices = (
            np.repeat(first_indices, num_choices)
            - 1
            - positions_within_runs(num_choices)
        )
        hashes = mix64(np.repeat(hashes, num_choices)) + tokens[first_indices]
    return hashes
