"""Whole-batch text work on numpy arrays: word bounds and hashes of byte ranges.

A batch of texts is one run of UTF-8 bytes plus the offset at which each text
starts, exactly as Arrow stores it, so no text is copied into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once inside a task; a longer text is one slice of its own.
SLICE_BYTES = 1 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) over whole texts; a null text is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            last = min(last, len(chunk))
            yield row + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last
        row += len(chunk)


def word_bounds(in_word: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and for each text the number of words before it.

    in_word marks the bytes that belong to words.  No word crosses two texts, or
    one of the positions in cuts.
    """
    limits = offsets if cuts is None else np.concatenate([offsets, cuts])
    limits = limits[(limits > 0) & (limits < len(in_word))]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    begins[limits] |= in_word[limits]
    ends = in_word.copy()
    ends[:-1] &= ~in_word[1:]
    ends[limits - 1] |= in_word[limits - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... (count of them) for every pair, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        room = max(n, 1 << 16)
        steps = np.full(room, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
        if room > SLICE_BYTES:  # one very long text must not hold memory for good
            return _powers.pop(base)[:n]
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class RangeHash:
    """64-bit hashes of any ranges of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self._sums[1:])
        self._back = _power(_INVERSE, len(codes) + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHash:
        return cls(_BYTE_CODES[data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges have equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))

    def sliding(self, size: int) -> np.ndarray:
        """Hashes of all ranges of one size, by their start."""
        return mix((self._sums[size:] - self._sums[:-size]) * self._back[: len(self._sums) - size] + np.uint64(size))
