"""Splitting a short series into stretches of constant level."""

from __future__ import annotations

import numpy as np

#: Costs that differ by less than this share are equal.
EQUAL = 1e-9


def level_shifts(values: np.ndarray, penalty: float) -> list[int]:
    """Where new levels start, so that squared distances from each level's mean plus ``penalty`` per shift are least.

    Of equal solutions the one with the fewest shifts counts, then the one whose
    shifts come first.  Time grows with the square of the length.
    """
    values = np.asarray(values, float)
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, len(values) + 1):
        # Distances from the mean of values[start:end], for every start.  Centred first, so that constant stretches cost nothing.
        tail = (values[:end] - values[end - 1])[::-1]
        counts = np.arange(1, end + 1)
        spread = np.maximum(np.cumsum(tail**2) - np.cumsum(tail) ** 2 / counts, 0)[::-1]
        chosen = None
        for start in range(end):
            before, shifts = best[start]
            option = before + penalty + spread[start], [*shifts, start] if start else shifts
            if chosen is None or _is_better(option, chosen):
                chosen = option
        best.append(chosen)
    return best[-1][1]


def _is_better(a: tuple[float, list[int]], b: tuple[float, list[int]]) -> bool:
    if abs(a[0] - b[0]) > EQUAL * max(abs(a[0]), abs(b[0])):
        return a[0] < b[0]
    return (len(a[1]), a[1]) < (len(b[1]), b[1])
