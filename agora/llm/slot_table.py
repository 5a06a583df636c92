"""A minimal perfect hash: n distinct 128-bit keys get the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

#: Cells per key still without a slot.  More cells need fewer levels.
ROOM = 1.5
#: 2**64 divided by the golden ratio.
SPREAD = 0x9E3779B97F4A7C15


class SlotTable:
    """Slots for the distinct rows of ``keys``, two unsigned 64-bit numbers each.

    Level by level, keys alone in their cell get the next slots, the others go
    on to the next level.  Each slot keeps its key, so that a look-up is checked.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        rest, used = keys, 0
        while len(rest):
            cells = np.full(int(ROOM * len(rest)) + 1, -1)
            at = self._cell(rest, len(self._levels), len(cells))
            alone = np.bincount(at, minlength=len(cells))[at] == 1
            cells[at[alone]] = used + np.arange(alone.sum())
            used += int(alone.sum())
            self._levels.append(cells)
            rest = rest[~alone]
        self.keys = np.empty_like(keys)
        self.keys[self._found(keys)] = keys

    @staticmethod
    def _cell(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        """The keys are digests, so multiplying their halves mixes them enough; each level alters one half."""
        mixed = (keys[:, 0] ^ np.uint64(level * SPREAD % 2**64)) * (keys[:, 1] | np.uint64(1))
        return ((mixed >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)

    def _found(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        for level, cells in enumerate(self._levels):
            todo = np.flatnonzero(slots < 0)
            slots[todo] = cells[self._cell(keys[todo], level, len(cells))]
        return slots

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each of ``keys``; raises KeyError if one isn't in the table."""
        slots = self._found(keys)
        if len(keys) and ((slots < 0).any() or (self.keys[slots] != keys).any()):
            raise KeyError("a key without a slot")
        return slots
