"""A cuckoo filter over 64-bit hashes. See Fan et al., "Cuckoo filter: practically better than Bloom", 2014."""

import random
from typing import Self

import numpy as np

from candleworks.llm.hashed_words import mix64

_BUCKET_SIZE = 4
_MAX_EVICTIONS = 500

# For each 16-bit fingerprint, the XOR mask that maps a bucket index to its alternate bucket.
_FINGERPRINT_HASHES = mix64(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint32)


class CuckooFilter:
    """A probabilistic set with deletion, no false negatives, and a false positive rate of about 1 in 10,000."""

    def __init__(self, data: bytes) -> None:
        self._table = np.frombuffer(data, "<u2").reshape(-1, _BUCKET_SIZE).copy()
        self._mask = len(self._table) - 1

    @classmethod
    def holding(cls, hashes: np.ndarray) -> Self:
        """Build a filter containing `hashes`, with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(hashes) // _BUCKET_SIZE).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SIZE * num_buckets))).insert(
            hashes
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._places(hashes)
        return (self._table[buckets] == fingerprints[:, None, None]).any(axis=(1, 2))

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False on overflow, which drops an entry and requires building a larger filter."""
        rng = random.Random(0)
        return all(
            self._place(fingerprint, buckets, rng)
            for fingerprint, buckets in zip(*self._places(hashes))
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash could remove another entry's fingerprint."""
        for fingerprint, buckets in zip(*self._places(hashes)):
            if not self._replace(buckets, fingerprint, 0):
                raise KeyError("only members can be deleted from a cuckoo filter")

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's fingerprint (never 0, which marks an empty slot) and its two candidate buckets."""
        fingerprints = (hashes >> 32) % 0xFFFF + 1
        return (
            fingerprints,
            np.stack([hashes, hashes ^ _FINGERPRINT_HASHES[fingerprints]], axis=1)
            & self._mask,
        )

    def _replace(self, buckets: np.ndarray, old: int, new: int) -> bool:
        rows, slots = np.nonzero(self._table[buckets] == old)
        self._table[buckets[rows[:1]], slots[:1]] = new
        return len(slots) > 0

    def _place(self, fingerprint: int, buckets: np.ndarray, rng: random.Random) -> bool:
        for _ in range(_MAX_EVICTIONS):
            if self._replace(buckets, 0, fingerprint):
                return True
            bucket = buckets[rng.randrange(2)]
            slot = rng.randrange(_BUCKET_SIZE)
            fingerprint, self._table[bucket, slot] = (
                self._table[bucket, slot],
                fingerprint,
            )
            buckets = (
                np.array([bucket, bucket ^ _FINGERPRINT_HASHES[fingerprint]])
                & self._mask
            )
        return False
