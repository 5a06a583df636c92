"""Arithmetic on bit slices: slice s of an attribute is a bitmap with bit s of its value in every row.

Weighted sums of attributes are formed for 64 rows at a time with the logic of
hardware adders, and the largest sums are found from the top slice down.
Bitmaps are arrays of unsigned 64-bit words; row r is bit r % 64 of word r // 64.
"""

from __future__ import annotations

import numpy as np


def sliced(values: np.ndarray) -> np.ndarray:
    """The slices ``[attribute, slice, word]`` of nonnegative integers ``[row, attribute]``; rows are filled up with zeros."""
    rows, attributes = values.shape
    padded = np.zeros((-(-rows // 64) * 64, attributes), np.int64)
    padded[:rows] = values
    depth = max(1, int(values.max(initial=0)).bit_length())
    padded = np.ascontiguousarray(padded.T)
    bits = [np.packbits((padded >> s & 1).astype(bool), axis=1, bitorder="little").view("<u8") for s in range(depth)]
    return np.stack(bits, axis=1)


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The slices ``[slice, word]`` of each row's sum of attributes times nonnegative ``weights``.

    Bitmaps of the same value are added three at a time: their sum bit stays, their
    carry joins the bitmaps of twice the value.
    """
    depth, words = slices.shape[1:]
    shifts = [(t, np.flatnonzero(weights >> t & 1)) for t in range(int(weights.max(initial=0)).bit_length())]
    total, carried, value = [], [], 0
    while value < depth + len(shifts) or carried:
        now = np.concatenate([np.empty((0, words), "<u8"), *carried, *(slices[chosen, value - t] for t, chosen in shifts if 0 <= value - t < depth)])
        carried = []
        while len(now) > 2:
            third = len(now) // 3
            a, b, c = now[:third], now[third : 2 * third], now[2 * third : 3 * third]
            odd = a ^ b
            carried.append(a & b | odd & c)
            now = np.concatenate([odd ^ c, now[3 * third :]])
        if len(now) == 2:
            carried.append(now[:1] & now[1:])
            now = now[:1] ^ now[1:]
        total.append(now[0] if len(now) else np.zeros(words, "<u8"))
        value += 1
    return np.stack(total) if total else np.zeros((1, words), "<u8")


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of bitmap ``among`` with the largest ``total``, the first ones of equals; all, if fewer."""
    chosen, open_ = np.zeros_like(among), among
    for bitmap in total[::-1]:
        larger = open_ & bitmap
        if np.bitwise_count(chosen | larger).sum() > k:
            open_ = larger
        else:
            chosen, open_ = chosen | larger, open_ & ~bitmap
    sure = rows_of(chosen)
    return np.concatenate([sure, rows_of(open_)[: k - len(sure)]])


def values_at(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sums of the given rows."""
    bits = total[:, rows // 64] >> (rows % 64).astype("<u8") & np.uint64(1)
    return (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0)
