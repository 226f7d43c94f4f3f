"""Vectorized tokenization of text batches into NumPy arrays of 64-bit word hashes, for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size, which bounds the temporary arrays and keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class HashedWords(NamedTuple):
    """A tokenized batch of texts: a flat, ordered array of word `hashes`, and each text's word count in `sizes`."""

    hashes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return positions_within_runs(self.sizes)

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using fewer than `n` words at the start of a text."""
        ngram_hashes = self.hashes.copy()
        has_previous = self.positions()[1:] > 0
        for _ in range(n - 1):
            ngram_hashes[1:] = (
                ngram_hashes[:-1] * _GOLDEN * has_previous + self.hashes[1:]
            )
        return ngram_hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. It is bijective, and each output bit depends on every input bit."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `slice_bytes` bytes, never splitting an individual text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null texts as UTF-8, each followed by a space, and return the bytes and text offsets."""
    encoded = texts.cast(pa.large_binary())
    return b" ".join([*encoded.to_pylist(), b""]), sizes_to_offsets(
        pc.binary_length(encoded).to_numpy() + 1
    )


def normalize_bytes(data: bytes, separators: str = whitespace) -> bytes:
    """Lowercase A-Z and replace each separator with a space. Separators must be ASCII."""
    from_chars = ascii_uppercase + separators
    to_chars = ascii_lowercase + " " * len(separators)
    return data.translate(bytes.maketrans(from_chars.encode(), to_chars.encode()))


def find_word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-delimited words. `data` must end with a space."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    return boundaries[0::2], boundaries[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span in 8-byte chunks. Spans must be non-empty."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * positions_within_runs(
        chunk_counts
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes), sizes_to_offsets(chunk_counts)[:-1]
    )


def hash_words(
    texts: pa.Array, separators: str = whitespace, hash_spans: Callable = span_hashes
) -> HashedWords:
    """Lowercase A-Z, split the texts on `separators`, and hash each word. Texts must not be null."""
    hashes, sizes = [], []
    for text_slice in iter_slices(texts):
        data, offsets = concat_utf8(text_slice)
        data = normalize_bytes(data, separators)
        starts, ends = find_word_spans(data)
        hashes.append(hash_spans(data, starts, ends))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    return HashedWords(np.concatenate(hashes), np.concatenate(sizes))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group values into Arrow lists of the given sizes. Hashes are viewed as int64, as Spark has no unsigned type."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), signed)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))
