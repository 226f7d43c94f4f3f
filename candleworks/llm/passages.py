"""Split texts into passages and extract a fixed-length feature vector for each."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candleworks.llm.hashed_words import (
    sizes_to_offsets,
    positions_within_runs,
    normalize_bytes,
    concat_utf8,
    span_hashes,
    find_word_spans,
)

PASSAGE_WORDS = 64

# Byte classes whose relative frequencies are features. All other bytes, mostly non-ASCII letters, form one more class.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    "\t\r",
    *punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32


class PassageBags(NamedTuple):
    """Passage `features` (one row per passage, in text order) and `sizes` (the number of passages per text)."""

    features: np.ndarray
    sizes: np.ndarray


def passage_bags(texts: pa.Array) -> PassageBags:
    """Split texts into passages of at most `PASSAGE_WORDS` words and compute their features.

    Features are the normalized histograms of byte classes, word lengths and word hashes, the rates of consecutive and
    overall duplicate words, and the relative passage length. A square root transform amplifies small frequencies.
    A text with no words yields one empty passage.
    """
    data, text_bounds = concat_utf8(texts)
    normalized = normalize_bytes(data)
    starts, ends = find_word_spans(normalized)
    hashes = span_hashes(normalized, starts, ends)
    n_words = np.diff(np.searchsorted(starts, text_bounds))
    sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    passage_offsets = sizes_to_offsets(sizes)[:-1]
    n_passages = sizes.sum()
    doc_indices = np.repeat(np.arange(len(sizes)), n_words)
    word_to_passage = (
        passage_offsets[doc_indices]
        + positions_within_runs(n_words) * sizes[doc_indices] // n_words[doc_indices]
    )

    is_passage_start = np.diff(word_to_passage, prepend=-1) > 0
    byte_starts = np.zeros(n_passages, np.int64)
    byte_starts[word_to_passage[is_passage_start]] = starts[is_passage_start]
    byte_starts[passage_offsets] = text_bounds[:-1]
    byte_to_passage = np.repeat(
        np.arange(n_passages), np.diff(byte_starts, append=len(data))
    )

    def compute_histograms(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    short_hashes = (hashes >> 32).astype(np.int64)
    passage_word_keys = word_to_passage << 32 | short_hashes
    features = [
        compute_histograms(
            byte_to_passage,
            np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8),
            len(_BYTE_CLASSES) + 1,
        ),
        compute_histograms(
            word_to_passage, np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_histograms(
            word_to_passage, short_hashes % _WORD_BUCKETS, _WORD_BUCKETS
        ),
        compute_histograms(
            word_to_passage, np.diff(passage_word_keys, prepend=-1) == 0, 2
        ),
        compute_histograms(
            word_to_passage, np.diff(np.sort(passage_word_keys), prepend=-1) == 0, 2
        ),
        np.bincount(word_to_passage, minlength=n_passages)[:, None] / PASSAGE_WORDS,
    ]
    return PassageBags(np.sqrt(np.hstack(features), dtype=np.float32), sizes)
