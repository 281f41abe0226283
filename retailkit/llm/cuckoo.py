"""Cuckoo filters: small sets of 64-bit keys that never forget a key and can also remove one.

A key is kept as a 16-bit fingerprint in one of two buckets of four slots. A full bucket pushes a
fingerprint on to its other bucket. Looking up a key that was never added may succeed by chance,
about once in 8000 times. All methods work on whole arrays of keys.
"""

from __future__ import annotations

import numpy as np

from retailkit.llm.hashing import mix

SLOTS = 4

#: Share of the slots that may be filled before a further table is begun.
FILL = 0.8


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and first bucket of each key."""
    h = mix(keys.astype(np.uint64))
    return ((h >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (h & np.uint64(buckets - 1)).astype(np.int64)


def _other(fingerprint: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """The second bucket of a fingerprint; from there the same rule leads back."""
    return bucket ^ (mix(fingerprint.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


class CuckooFilter:
    """A set of keys in one or more tables of fingerprints; grows by a table when the last one is full.

    Every key must be added once and may be removed only while it is in the set: then no key in the
    set is ever reported missing.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, dtype=np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]

    def tobytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            found |= self._holds(table, keys)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add keys, each of which is not in the set."""
        if not len(keys):
            return
        last = self.tables[-1].size if self.tables else 0
        if self.tables and np.count_nonzero(self.tables[-1]) + len(keys) <= FILL * last:
            grown = _filled(self.tables[-1], keys)
            if grown is not None:
                self.tables[-1] = grown
                return
        slots = max(len(keys) / FILL, 2 * last, 64)
        while (table := _filled(np.zeros((1 << int(np.ceil(np.log2(slots / SLOTS))), SLOTS), dtype=np.uint16), keys)) is None:
            slots *= 2
        self.tables.append(table)

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, each of which is in the set.

        Where two tables have the fingerprint it is unknown which one is the key's. Both stay then:
        that may report a missing key as present, but never the reverse.
        """
        found = [CuckooFilter._holds(table, keys) for table in self.tables]
        once = np.sum(found, axis=0) == 1 if found else np.zeros(len(keys), dtype=bool)
        for table, held in zip(self.tables, found, strict=True):
            mine = keys[held & once]
            f, b = _places(mine, len(table))
            left = np.arange(len(mine))
            for bucket in (b, _other(f, b, len(table))):
                waiting, left = left, []
                while len(waiting):
                    # One fingerprint leaves each bucket per turn.
                    _, first = np.unique(bucket[waiting], return_index=True)
                    one = waiting[first]
                    hit = table[bucket[one]] == f[one][:, None]
                    there = hit.any(axis=1)
                    table[bucket[one[there]], hit[there].argmax(axis=1)] = 0
                    left.append(one[~there])
                    waiting = np.delete(waiting, first)
                left = np.concatenate(left) if left else waiting

    @staticmethod
    def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        f, b = _places(keys, len(table))
        return (table[b] == f[:, None]).any(axis=1) | (table[_other(f, b, len(table))] == f[:, None]).any(axis=1)


def _filled(table: np.ndarray, keys: np.ndarray, turns: int = 1000) -> np.ndarray | None:
    """A copy of the table with the keys' fingerprints added; None if some find no place."""
    table = table.copy()
    f, b = _places(keys, len(table))
    for turn in range(turns):
        if not len(f):
            return table
        # One fingerprint enters each bucket per turn: a free slot, or that of another, which moves on.
        _, one = np.unique(b, return_index=True)
        rows = table[b[one]]
        free = rows == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
        pushed = rows[np.arange(len(one)), slot]
        table[b[one], slot] = f[one]
        out = pushed != 0
        f = np.concatenate((np.delete(f, one), pushed[out]))
        b = _other(f, np.concatenate((np.delete(b, one), b[one][out])), len(table))
    return None
