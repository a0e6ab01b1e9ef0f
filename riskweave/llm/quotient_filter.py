"""Counting quotient filters over sorted 64-bit fingerprints.

A fingerprint is split into a quotient (high bits) and a remainder (low bits).
The filter keeps, for a range of quotients, which quotients are occupied, the
remainders of each quotient's run in ascending order, where each run ends, and
how often each remainder was counted.  Nothing is rounded off, so filters merge
without loss: equal remainders of equal quotients add their counts.
"""

from __future__ import annotations

import numpy as np

#: Quotients in one segment of a filter, as a power of two.
QUOTIENT_BITS = 8

SEGMENT_SCHEMA = "segment int, occupied binary, run_ends binary, remainders binary, counts binary"


def counted(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order, and the summed count of each."""
    if counts is None:
        return np.unique(fingerprints, return_counts=True)
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def encode(fingerprints: np.ndarray, counts: np.ndarray, segment_bits: int) -> list[tuple[int, bytes, bytes, bytes, bytes]]:
    """The filter of sorted distinct fingerprints, cut into segments by their highest bits."""
    remainder_bits = 64 - segment_bits - QUOTIENT_BITS
    width = -(-remainder_bits // 8)
    segments = (fingerprints >> np.uint64(64 - segment_bits)).astype(np.int64)
    bounds = np.flatnonzero(np.diff(segments, prepend=-1, append=1 << segment_bits))
    rows = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        quotients = (fingerprints[low:high] >> np.uint64(remainder_bits)) & np.uint64((1 << QUOTIENT_BITS) - 1)
        remainders = fingerprints[low:high] & np.uint64((1 << remainder_bits) - 1)
        occupied = np.zeros(1 << QUOTIENT_BITS, dtype=bool)
        occupied[quotients] = True
        rows.append(
            (
                int(segments[low]),
                np.packbits(occupied).tobytes(),
                np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
                remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                counts[low:high].astype("<u4").tobytes(),
            )
        )
    return rows


def decode(segment: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a segment holds."""
    remainder_bits = 64 - segment_bits - QUOTIENT_BITS
    width = -(-remainder_bits // 8)
    totals = np.frombuffer(counts, "<u4").astype(np.int64)
    low = np.zeros((len(totals), 8), dtype=np.uint8)
    low[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(totals)).astype(np.int64)
    run = np.cumsum(ends) - ends
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[run].astype(np.uint64)
    high = (np.uint64(segment) << np.uint64(QUOTIENT_BITS)) | quotients
    return (high << np.uint64(remainder_bits)) | low.view("<u8").ravel(), totals


def merge(segments: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join decoded segments of one quotient range: sorted remainders meet and add their counts."""
    return counted(np.concatenate([s[0] for s in segments]), np.concatenate([s[1] for s in segments]))
