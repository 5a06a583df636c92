"""Counting quotient filters over 64-bit fingerprints, as compact byte strings.

A fingerprint splits into a quotient (its upper bits) and a remainder.  The
filter keeps one bit per quotient that occurs, the remainders in sorted order
with a bit at the end of each quotient's run, and counts for the remainders
that came more than once.  Nothing is lost: the fingerprints and their counts
can be read back in order, so filters built apart merge exactly.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<BBBII")


def counted(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order and how often each came."""
    if counts is None:
        return np.unique(fingerprints, return_counts=True)
    order = np.argsort(fingerprints, kind="stable")
    ordered = fingerprints[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
    return ordered[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def packed(fingerprints: np.ndarray, counts: np.ndarray, shared_bits: int = 0) -> bytes:
    """The filter of distinct sorted ``fingerprints`` whose first ``shared_bits`` bits are equal."""
    n = len(fingerprints)
    quotient_bits = min(max(n.bit_length(), 1), 24)
    remainder_bits = 64 - shared_bits - quotient_bits
    width = -(-remainder_bits // 8)
    prefix = int(fingerprints[0]) >> (64 - shared_bits) if n and shared_bits else 0
    quotients = ((fingerprints >> np.uint64(remainder_bits)) & np.uint64((1 << quotient_bits) - 1)).astype(np.int64)
    remainders = fingerprints & np.uint64((1 << remainder_bits) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_end = np.r_[quotients[1:] != quotients[:-1], [True] * bool(n)].astype(bool)
    repeated = counts > 1
    return b"".join(
        (
            _HEAD.pack(shared_bits, quotient_bits, width, n, prefix),
            np.packbits(occupied).tobytes(),
            np.packbits(run_end).tobytes(),
            np.packbits(repeated).tobytes(),
            remainders.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width].tobytes(),
            counts[repeated].astype("<i8").tobytes(),
        )
    )


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints in order and their counts."""
    shared_bits, quotient_bits, width, n, prefix = _HEAD.unpack_from(data)
    at = _HEAD.size

    def bits(count: int) -> np.ndarray:
        nonlocal at
        size = -(-count // 8)
        got = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count).astype(bool)
        at += size
        return got

    occupied, run_end, repeated = bits(1 << quotient_bits), bits(n), bits(n)
    padded = np.zeros((n, 8), np.uint8)
    padded[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    counts = np.ones(n, np.int64)
    counts[repeated] = np.frombuffer(data, "<i8", int(repeated.sum()), at + n * width)
    run = np.cumsum(run_end) - run_end
    quotients = np.flatnonzero(occupied)[run].astype(np.uint64)
    remainder_bits = 64 - shared_bits - quotient_bits
    upper = np.uint64((prefix << (64 - shared_bits)) & ((1 << 64) - 1)) if shared_bits else np.uint64(0)
    return upper | (quotients << np.uint64(remainder_bits)) | padded.view("<u8").ravel(), counts


def merged(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all ``filters`` in order, with their summed counts."""
    parts = [unpacked(x) for x in filters]
    return counted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
