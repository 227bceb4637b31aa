"""A vectorised cuckoo filter (Fan et al. 2014) over arrays of 64-bit keys."""

from typing import Self

import numpy as np

from wordweir.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
# Insertions quickly start to fail above this load factor.
_MAX_LOAD_FACTOR = 0.95
_MAX_KICKS = 500
_FINGERPRINT_DTYPE = np.dtype("<u2")


class FilterOverflowError(Exception):
    """A key could not be placed. The filter has dropped it and must be rebuilt from all keys."""


class CuckooFilter:
    """An approximate membership filter that supports deletion and uses two to four bytes per key.

    Each key is stored as a 16-bit fingerprint in one of two candidate buckets. Either bucket can be
    computed from the other and the fingerprint. The false positive rate is about 1 in 8,000.
    """

    def __init__(self, data: bytes):
        self._slots = (
            np.frombuffer(data, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def with_room_for(cls, n_keys: int) -> Self:
        n_buckets = (
            1 << int(n_keys / (_SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR)).bit_length()
        )
        return cls(bytes(n_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize))

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    @property
    def n_slots(self) -> int:
        return self._slots.size

    @property
    def n_keys(self) -> int:
        return int(np.count_nonzero(self._slots))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. There are no false negatives."""
        fingerprints, buckets = self._locate(keys)
        entries = np.hstack(
            [self._slots[buckets], self._slots[self._other(fingerprints, buckets)]]
        )
        return (entries == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys not yet present. A full bucket evicts an entry to its alternate bucket."""
        if self.n_keys + len(keys) > self.n_slots:
            raise FilterOverflowError
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            to_insert = _first_occurrence_indices(buckets)
            is_free = self._slots[buckets[to_insert]] == 0
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(to_insert))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), random_slots)
            targets = buckets[to_insert], slots
            fingerprints[to_insert], self._slots[targets] = (
                self._slots[targets],
                fingerprints[to_insert],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            if not len(fingerprints):
                return
            buckets = self._other(fingerprints, buckets)
        raise FilterOverflowError

    def admit(self, keys: np.ndarray) -> np.ndarray:
        """Insert each key unless it already tests positive, and return a mask of those hits."""
        is_hit = np.zeros(len(keys), bool)
        pending = np.arange(len(keys))
        buckets = self._locate(keys)[1]
        while len(pending):
            is_hit[pending] = self.contains(keys[pending])
            pending = pending[~is_hit[pending]]
            # Keys in the same bucket may be duplicates, so insert one per bucket per iteration.
            to_insert = _first_occurrence_indices(buckets[pending])
            self.insert(keys[pending[to_insert]])
            pending = np.delete(pending, to_insert)
        return is_hit

    def delete(self, keys: np.ndarray) -> None:
        """Delete distinct, previously inserted keys. An absent key could remove a colliding one."""
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(fingerprints, buckets))
            to_delete = _first_occurrence_indices(buckets)
            matches = self._slots[buckets[to_delete]] == fingerprints[to_delete, None]
            if not matches.any(axis=1).all():
                raise KeyError("only members can be deleted from a cuckoo filter")
            self._slots[buckets[to_delete], matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, to_delete)
            buckets = np.delete(buckets, to_delete)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint (never 0, which marks a free slot) and primary bucket."""
        hashes = mix64(keys.astype(np.uint64))
        return ((hashes >> 32) % 0xFFFF + 1).astype(
            _FINGERPRINT_DTYPE
        ), self._bucket_of(hashes)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket_of(mix64(fingerprints.astype(np.uint64)))

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._slots) - 1)).astype(np.int64)


def _first_occurrence_indices(buckets: np.ndarray) -> np.ndarray:
    return np.unique(buckets, return_index=True)[1]
