"""Minimum bin slack over a histogram of lengths.

Windows of one capacity are filled from a stock of lengths.  The largest length
left opens a window; a subset-sum table held in the bits of one integer (bit s
is set if some choice of lengths sums to s) then finds the choice that fills
the window closest to capacity, and walking the table back gives how many of
each length it took.  The same filling is repeated as often as the stock
allows, so the work depends on the number of distinct lengths, not of pieces.
"""

from __future__ import annotations

from collections import Counter


def closest_fill(stock: dict[int, int], room: int) -> dict[int, int]:
    """Counts of lengths from ``stock`` whose sum is at most ``room`` and as near to it as possible."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x, n in stock.items() if n and x <= room), reverse=True):
        take = 1
        left = min(stock[length], room // length)
        while left and not reach >> room & 1:  # 1, 2, 4, ... copies at once reach every count
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


def fillings(stock: dict[int, int], capacity: int) -> tuple[list[tuple[int, dict[int, int]]], dict[int, int]]:
    """``(times, counts by length)`` of full windows, and the lengths that fill none.

    A length whose closest filling leaves slack is set aside: the stock only
    shrinks, so no later window could take it without slack either.
    """
    stock, full, aside = {x: n for x, n in stock.items() if n}, [], {}
    while stock:
        first = max(stock)
        stock[first] -= 1
        used = Counter(closest_fill(stock, capacity - first))
        stock[first] += 1
        used[first] += 1
        if sum(x * n for x, n in used.items()) < capacity:
            aside[first] = stock.pop(first)
            continue
        times = min(stock[x] // n for x, n in used.items())
        full.append((times, dict(used)))
        for x, n in used.items():
            stock[x] -= times * n
            if not stock[x]:
                del stock[x]
    return full, aside
