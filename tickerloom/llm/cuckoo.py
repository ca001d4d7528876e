"""A cuckoo filter: a compact set with false positives but no false negatives. Supports deletion."""

from __future__ import annotations

from random import Random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key (a uniform 64-bit hash) in one of two buckets.

    Each bucket index can be derived from the other and the fingerprint, so a fingerprint can be
    relocated without its key. Zero marks an empty slot. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, table: np.ndarray) -> None:
        self._table = table
        self._random = Random(0)

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        num_buckets = (
            1 << int(capacity / (_SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR)).bit_length()
        )
        return cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes, num_buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(num_buckets, -1).copy())

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    @property
    def buckets(self) -> int:
        return len(self._table)

    @property
    def room(self) -> int:
        """Remaining capacity, in keys, before the filter should be replaced by a larger one."""
        return int(self.buckets * _SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR) - int(
            np.count_nonzero(self._table)
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._address(keys)
        slots = np.hstack(
            [self._table[bucket], self._table[self._other(bucket, fingerprint)]]
        )
        return (slots == fingerprint[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        for bucket, fingerprint in np.column_stack(self._address(keys)).tolist():
            if not self._swap_in(bucket, 0, fingerprint):
                self._push(self._other(bucket, fingerprint), fingerprint)

    def delete(self, keys: np.ndarray) -> None:
        """Delete inserted keys. Deleting a key never inserted may remove another key's fingerprint."""
        for bucket, fingerprint in np.column_stack(self._address(keys)).tolist():
            if not self._swap_in(bucket, fingerprint, 0):
                self._swap_in(self._other(bucket, fingerprint), fingerprint, 0)

    def _push(self, bucket: int, fingerprint: int) -> None:
        """Insert with eviction. At the eviction limit, widen the buckets so no entry is lost."""
        for _ in range(_MAX_EVICTIONS):
            if self._swap_in(bucket, 0, fingerprint):
                return
            slot = self._random.randrange(self._table.shape[1])
            fingerprint, self._table[bucket, slot] = (
                int(self._table[bucket, slot]),
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        self._table = np.pad(self._table, ((0, 0), (0, 1)))
        self._table[bucket, -1] = fingerprint

    def _swap_in(self, bucket: int, old: int, new: int) -> bool:
        slots = self._table[bucket].tolist()
        if old in slots:
            self._table[bucket, slots.index(old)] = new
        return old in slots

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = keys & (self.buckets - 1)
        fingerprint = (keys >> 40) % 0xFFFF + 1
        return bucket.astype(np.int64), fingerprint.astype(np.int64)

    def _other(
        self, bucket: int | np.ndarray, fingerprint: int | np.ndarray
    ) -> int | np.ndarray:
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER)) & (self.buckets - 1)
