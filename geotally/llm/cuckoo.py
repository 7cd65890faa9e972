"""Cuckoo filters over arrays of 64-bit keys, with bulk insertion and deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_ROUNDS = 500


class CuckooFilter:
    """A set of 16-bit fingerprints in buckets of four slots.

    A key's two possible buckets follow from its fingerprint and either
    bucket, so stored entries can move and be removed.  Keys are inserted
    once each; the caller's reference counts say when a key is new and when
    its last reference has gone.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized_for(cls, n_keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, n_keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        size = len(keys)
        while True:
            made = cls.sized_for(size)
            if made.insert(keys):
                return made
            size *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        prints = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return prints, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(keys)
        other = self._other(bucket, prints)
        return ((self.table[bucket] == prints[:, None]).any(axis=1)
                | (self.table[other] == prints[:, None]).any(axis=1))

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false if the table is too full (the filter must then be built anew)."""
        prints, bucket = self._places(keys)
        for turn in range(MAX_ROUNDS):
            prints, bucket = self._place_free(prints, bucket)
            prints, bucket = self._place_free(prints, self._other(bucket, prints))
            if not len(prints):
                return True
            # both buckets are full: an entry of each makes room and moves on
            full, first = np.unique(bucket, return_index=True)
            slot = turn % SLOTS
            moved = self.table[full, slot].copy()
            self.table[full, slot] = prints[first]
            prints = np.concatenate([moved, np.delete(prints, first)])
            bucket = np.concatenate([self._other(full, moved), np.delete(bucket, first)])
        return False

    def _place_free(self, prints: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fill free slots of the given buckets; returns what found none."""
        order = np.argsort(bucket, kind="stable")
        prints, bucket = prints[order], bucket[order]
        rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = self.table[bucket] == 0
        fits = rank < free.sum(axis=1)
        slot = (free[fits].cumsum(axis=1) == rank[fits, None] + 1).argmax(axis=1)
        self.table[bucket[fits], slot] = prints[fits]
        return prints[~fits], bucket[~fits]

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, bucket in zip(*self._places(keys)):
            for place in (bucket, int(self._other(np.array([bucket]), np.array([mark]))[0])):
                slots = np.flatnonzero(self.table[place] == mark)
                if len(slots):
                    self.table[place, slots[0]] = 0
                    break
