"""A cuckoo filter over 64-bit keys, filled and searched with numpy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class CuckooFilter:
    """Says whether a key may be present; unlike a Bloom filter it can also forget keys.

    A key is a 16-bit print in one of two buckets, and each bucket follows from the other
    and the print. False positives are rare (about 1 in 8,000) and there are no false
    negatives. Remove only keys that were added.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct ``keys``, with room for a quarter more."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(keys)) * 1.25 / SLOTS))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = _mix(np.asarray(keys).astype(np.uint64))
        prints = (mixed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1  # zero marks an empty slot
        first = (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (_mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return (self.table[first] == prints[:, None]).any(1) | (self.table[second] == prints[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Adds distinct keys; False, with the filter unusable, when they don't fit."""
        prints, *buckets = self._places(keys)
        buckets = np.stack(buckets)
        for choice in (0, 1):
            for slot in range(SLOTS):  # all keys at once; of those that want the same free slot, one gets it
                free = np.flatnonzero(self.table[buckets[choice], slot] == 0)
                wanted, at = np.unique(buckets[choice][free], return_index=True)
                self.table[wanted, slot] = prints[free[at]]
                prints, buckets = np.delete(prints, free[at]), np.delete(buckets, free[at], axis=1)
        return all(self._kick(p, b) for p, b in zip(prints, buckets[1], strict=True))

    def _kick(self, print_: np.uint16, bucket: np.int64) -> bool:
        """Places one print by moving others to their other bucket."""
        for turn in range(MAX_KICKS):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = print_
                return True
            slot = (turn + int(bucket)) % SLOTS
            print_, self.table[bucket, slot] = self.table[bucket, slot], print_
            bucket = self._other(np.array([bucket]), np.array([print_]))[0]
        return False

    def remove(self, keys: np.ndarray) -> None:
        for print_, *buckets in zip(*self._places(keys), strict=True):
            for bucket in buckets:
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
