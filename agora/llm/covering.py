"""Anchors of a covering code for 64-bit fingerprints.

Two fingerprints that differ in at most three bits differ in at most one bit in
one of their halves.  A half has 32 bits: 31 of a Hamming code and a free one.
The code words are the anchors; every half lies within one bit of an anchor (the
covering radius), so a half that differs from it in one more bit lies within
two.  Taking each fingerprint to all anchors within two bits of each half thus
brings every such pair together at some anchor, and only 2 of 2^27 anchors hold
a pair that has nothing in common, about.
"""

from __future__ import annotations

import numpy as np

#: Most differing bits for which every pair meets.
MOST_BITS = 3


def _flips() -> np.ndarray:
    """For each syndrome, the bits to flip to reach the anchors within two bits; 17 of them, or 2 and repeats.

    Flipping the bit that the syndrome names gives a code word, and so do two
    bits whose numbers combine to it by exclusive or.  Bit 31 is the free one.
    """
    free = 1 << 31
    rows = [[0, free] + [0] * 15]
    for s in range(1, 32):
        pairs = [1 << (a - 1) | 1 << ((a ^ s) - 1) for a in range(1, 32) if a < a ^ s]
        rows.append([1 << (s - 1), free | 1 << (s - 1), *pairs])
    return np.array(rows, np.uint64)


def _syndromes() -> np.ndarray:
    """For each byte of a half and each value of it, the exclusive or of the numbers of its set bits, 1 to 31."""
    table = np.zeros((4, 256), np.uint8)
    for byte in range(4):
        for bit in range(8):
            number = 8 * byte + bit + 1
            if number < 32:
                table[byte, np.arange(256) >> bit & 1 == 1] ^= number
    return table


FLIPS, SYNDROMES = _flips(), _syndromes()


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(which, anchor)``: the anchors of each fingerprint; an anchor's top bit tells the half."""
    which, found = [], []
    for half in range(2):
        part = fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        syndrome = np.zeros(len(part), np.uint8)
        for byte in range(4):
            syndrome ^= SYNDROMES[byte, (part >> np.uint64(8 * byte) & np.uint64(255)).astype(np.int64)]
        words = part[:, None] ^ FLIPS[syndrome] | np.uint64(half << 32)
        real = np.ones(words.shape, bool)
        real[syndrome == 0, 2:] = False
        which.append(np.nonzero(real)[0])
        found.append(words[real])
    return np.concatenate(which), np.concatenate(found)
