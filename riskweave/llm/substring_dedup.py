"""Removal of long repeated word sequences, found with difference-cover anchors.

Of every `period` word positions of a document only those in a difference cover
carry an anchor, the hash of a short run of words.  The positions in a cover
differ by every number modulo the period, so wherever two equal windows stand in
their documents, at one offset both have an anchor, and these are equal.  Only
around anchors that repeat are matches extended to whole windows and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package
from riskweave.llm.parts import KEYS_SCHEMA, KeySet, dealt, keys_of_part, shared_keys
from riskweave.llm.text_arrays import WHITE_SPACE, RangeHash, text_slices, word_bounds

#: Difference covers by period: any two numbers modulo the period are differences of two entries.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


class WordRuns:
    """Hashes of the word runs of a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, self.before = word_bounds(~WHITE_SPACE[data], offsets)
        self._codes = RangeHash(RangeHash.of_bytes(data).hashes(starts, ends))
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.before))

    def inside(self, size: int) -> np.ndarray:
        """Word positions from which `size` words of the same text follow."""
        return np.flatnonzero(np.arange(len(self.text)) + size <= self.before[self.text + 1])

    def hashes(self, positions: np.ndarray, size: int) -> np.ndarray:
        return self._codes.hashes(positions, positions + size)

    def marked(self, starts: np.ndarray, first: int, last: int) -> np.ndarray:
        """Which words lie from start + first to start + last (exclusive) of any start, within its text."""
        text = self.text[starts]
        begins = np.bincount(np.maximum(starts + first, self.before[text]), minlength=len(self.text) + 1)
        ends = np.bincount(np.minimum(starts + last, self.before[text + 1]), minlength=len(self.text) + 1)
        return np.cumsum(begins - ends)[:-1] > 0


def remove_repeated_runs(docs: DataFrame, words: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words that stay, joined by one space.

    A word goes when a run of `words` words that covers it also starts anywhere
    else, in the same document or another one.  Runs are judged on the input.
    Every copy of a repeated run goes, the first one too.

    A null, empty or blank text has no words.  Null ids are documents like any
    other, and repeated rows repeat each other's runs.  An empty table gives an
    empty result.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    period = max(p for p in COVERS if p <= max(1, words * 2 // 3))
    cover = np.zeros(period, dtype=bool)
    cover[list(COVERS[period])] = True
    size = words - period + 1  # an anchor at any of the first `period` words of a window lies within it
    texts, parts = dealt(docs, id_column, text_column)

    def anchors(runs: WordRuns) -> tuple[np.ndarray, np.ndarray]:
        at = runs.inside(size)
        at = at[cover[(at - runs.before[runs.text[at]]) % period]]
        return at, runs.hashes(at, size)

    def anchor_keys(key: tuple, rows: pa.Table) -> pa.Table:
        found = [np.unique(anchors(WordRuns(data, offsets))[1], return_counts=True) for _, data, offsets in text_slices(rows["text"])]
        return keys_of_part(key, found, parts)

    def window_keys(key: tuple, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        known, found = KeySet(repeated), []
        for _, data, offsets in text_slices(rows["text"]):
            runs = WordRuns(data, offsets)
            at, codes = anchors(runs)
            near = runs.marked(at[known.holds(codes)], 1 - period, 1)
            windows = runs.inside(words)
            found.append(np.unique(runs.hashes(windows[near[windows]], words), return_counts=True))
        return keys_of_part(key, found, parts)

    def keep(key: tuple, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        known, totals, removed, kept = KeySet(repeated), [], [], []
        for _, data, offsets in text_slices(rows["text"]):
            runs = WordRuns(data, offsets)
            windows = runs.inside(words)
            gone = runs.marked(windows[known.holds(runs.hashes(windows, words))], 0, words)
            sums = np.append(0, np.cumsum(gone))[runs.before]
            raw = data.tobytes()
            for i, lost in enumerate(np.diff(sums).tolist()):
                own = raw[offsets[i] : offsets[i + 1]].split()  # bytes.split() knows ASCII white space only
                if lost:
                    own = [own[j] for j in np.flatnonzero(~gone[runs.before[i] : runs.before[i + 1]]).tolist()]
                kept.append(b" ".join(own))
            totals.append(np.diff(runs.before))
            removed.append(np.diff(sums))
        join = lambda arrays: pa.array(np.concatenate([np.empty(0, np.int64), *arrays]), pa.int64())
        return pa.table({"doc_id": rows["doc_id"], "n_words": join(totals), "n_removed": join(removed), "kept": pa.array(kept, pa.large_binary()).cast(pa.binary())})

    grouped = texts.groupBy("part")
    shared_anchors = shared_keys(grouped.applyInArrow(anchor_keys, KEYS_SCHEMA))
    shared_windows = shared_keys(grouped.cogroup(shared_anchors.groupBy("part")).applyInArrow(window_keys, KEYS_SCHEMA))
    cleaned = grouped.cogroup(shared_windows.groupBy("part")).applyInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def repeated_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to long repeated runs, with a digest of the rest."""
    cleaned = remove_repeated_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
