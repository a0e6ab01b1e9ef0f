"""A compact table of words and their token ids, found by the hash of the word."""

from __future__ import annotations

import numpy as np

from riskweave.llm.text_arrays import spread


class WordTable:
    """Ascending word hashes with the ids of each word, about 20 bytes a word."""

    def __init__(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._counts = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.uint32)
        self._ids = np.empty(0, np.uint16)

    def __len__(self) -> int:
        return len(self._hashes)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that the table lacks."""
        if not len(self):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self) - 1)
        return np.flatnonzero(self._hashes[at] != hashes)

    def add(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add words that the table lacks, with the number of ids of each and all their ids."""
        if len(ids) and ids.max() > 0xFFFF:
            self._ids = self._ids.astype(np.uint32)
        starts = (len(self._ids) + np.cumsum(counts, dtype=np.int64) - counts).astype(np.uint32)
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._counts = np.concatenate([self._counts, counts.astype(np.uint32)])[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])

    def ids_of(self, hashes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text given as distinct words and their order, and how many ids come before each word."""
        at = np.searchsorted(self._hashes, hashes)
        counts = self._counts[at].astype(np.int64)[which]
        return self._ids[spread(self._starts[at].astype(np.int64)[which], counts)].astype(np.uint32), np.append(0, np.cumsum(counts))
