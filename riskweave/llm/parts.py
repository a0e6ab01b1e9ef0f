"""Finding what repeats across a corpus without gathering its copies.

Documents are dealt into parts of similar size.  Each part sends every key that
it holds once, whatever the number of its copies, and hears back which of its
keys other parts hold too.  A passage that a third of all documents share thus
costs one key per part, and the texts move once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one part, and for which the keys are compared in one bucket.
PART_BYTES = 8 << 20

KEYS_SCHEMA = "bucket int, part int, keys binary, several binary"
SHARED_SCHEMA = "part int, keys binary"


def dealt(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """(part, doc_id, text) and the number of parts, which follows the volume of text alone.

    The keys of all parts are compared in as many buckets, so a part sends no row for
    most buckets once it has fewer keys than there are buckets.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    return source.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int").alias("part"), "doc_id", "text"), parts


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of ascending keys begins; buckets are equal ranges of keys."""
    width = -(-(1 << 64) // buckets)
    limits = np.array([i * width for i in range(1, buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])


def key_rows(part: int, keys: np.ndarray, several: np.ndarray, buckets: int) -> pa.Table:
    """A part's ascending distinct keys, cut by bucket; several marks those that repeat within the part."""
    bounds = bucket_bounds(keys, buckets)
    used = np.flatnonzero(np.diff(bounds))
    spans = [(bounds[b], bounds[b + 1]) for b in used]
    return pa.table(
        {
            "bucket": pa.array(used, pa.int32()),
            "part": pa.array([part] * len(used), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "several": pa.array([np.packbits(several[a:b]).tobytes() for a, b in spans], pa.binary()),
        }
    )


def keys_of_part(key: tuple, found: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.Table:
    """Key rows of a part from the distinct keys and counts of each slice of its texts."""
    keys, slices = np.unique(np.concatenate([np.empty(0, np.uint64), *(k for k, _ in found)]), return_counts=True)
    several = slices > 1
    for own, counts in found:
        several[np.searchsorted(keys, own[counts > 1])] = True
    return key_rows(key[0].as_py(), keys, several, buckets)


def _shared(rows: pa.Table) -> pa.Table:
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows["keys"]]
    several = [np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(k)) for s, k in zip(rows["several"], keys)]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    same = ranked[1:] == ranked[:-1]
    repeats = np.concatenate(several).astype(bool)
    repeats[order[1:][same]] = True
    repeats[order[:-1][same]] = True
    found = np.split(repeats, np.cumsum([len(k) for k in keys])[:-1])
    answers = [(part, k[f].tobytes()) for part, k, f in zip(rows["part"].to_pylist(), keys, found) if f.any()]
    return pa.table({"part": pa.array([p for p, _ in answers], pa.int32()), "keys": pa.array([k for _, k in answers], pa.binary())})


def shared_keys(requests: DataFrame) -> DataFrame:
    """For each part, those of its keys that stand in another part or repeat within it; no row where there are none."""
    return requests.groupBy("bucket").applyInArrow(_shared, SHARED_SCHEMA)


class KeySet:
    """Fast membership in a part's answer."""

    def __init__(self, rows: pa.Table) -> None:
        self._keys = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(k.as_py(), np.uint64) for k in rows["keys"])]))
        self._shift = np.uint64(64 - 24)
        self._heads = np.zeros(1 << 24, dtype=bool)
        self._heads[self._keys >> self._shift] = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = self._heads[values >> self._shift]
        likely = np.flatnonzero(found)
        if len(likely):
            at = np.minimum(np.searchsorted(self._keys, values[likely]), len(self._keys) - 1)
            found[likely] = self._keys[at] == values[likely]
        return found
