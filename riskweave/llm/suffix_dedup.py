"""Removal of byte strings that an earlier document holds already, by sorting suffixes.

In every window of a text one short string with the lowest hash is its anchor, so
equal windows have equal anchors at the same place.  Windows next to each other
mostly share an anchor; together they form a context.  Contexts of anchors that
repeat meet in one task, which sorts their suffixes from the anchor on, and their
prefixes before it read backwards.  Windows are equal when they lie in the same
runs of both orders, and each run tells the smallest document that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package
from riskweave.llm.parts import KEYS_SCHEMA, KeySet, bucket_bounds, dealt, keys_of_part, shared_keys
from riskweave.llm.suffix_sort import deep_shallow_order
from riskweave.llm.text_arrays import RangeHash, spread, text_slices

CONTEXTS_SCHEMA = "bucket int, part int, contexts binary, text binary"
ANSWERS_SCHEMA = "part int, answers binary"
#: A context as it is sent, beside its bytes: smallest document, bytes before the anchor, windows.
CONTEXT = np.dtype([("doc", "<i8"), ("before", "u1"), ("windows", "u1")])
#: Contexts that are sorted at once; those of one anchor stay together.
SORTED_CONTEXTS = 30_000
#: Bytes of text whose anchors are sought at once; this takes about a hundred times as much memory.
SOUGHT_BYTES = 1 << 18
ANSWER = np.dtype([("key", "<u8"), ("earlier", "<u4")])
_PLACE = np.uint64((1 << 31) - 1)


class Contexts:
    """The anchors of a batch of texts, each with the first and last window that it stands for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> None:
        self.first = self.last = self.at = np.empty(0, np.int64)
        self.anchors = self.keys = np.empty(0, np.uint64)
        if len(data) < length:
            return
        hashes = RangeHash.of_bytes(data)
        codes = hashes.sliding(anchor)
        lowest, reach, wanted = (codes & ~_PLACE) | np.arange(len(codes), dtype=np.uint64), 1, length - anchor + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
        whole = np.ones(len(data), dtype=bool)  # windows that end within their text
        sizes = np.minimum(np.diff(offsets), length - 1)
        whole[spread(offsets[1:] - sizes, sizes)] = False
        windows = np.flatnonzero(whole[: len(lowest)])
        if not len(windows):
            return
        place = (lowest[windows] & _PLACE).astype(np.int64)
        new = np.append(True, (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1))
        self.first, self.last = windows[new], windows[np.append(new[1:], True)]
        self.at = place[new]
        self.anchors = codes[self.at]
        self.keys = hashes.hashes(self.first, self.last + length)


def _smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the smallest document of each distinct key, and the number of the key of each row."""
    order = np.lexsort((docs, keys))
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def earlier_windows(contexts: np.ndarray, keys: np.ndarray, anchors: np.ndarray, starts: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each context a bit per window: whether a document smaller than the context's own holds it."""
    one, which = _smallest(keys, contexts["doc"])
    distinct = contexts[one]
    masks = np.zeros(len(one), dtype=np.uint32)
    _, anchor, held = np.unique(anchors[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(held[anchor] > 1)  # an anchor with one context has nothing else to compare
    if len(mixed):
        own, begins = distinct[mixed], starts[one][mixed]
        before, windows = own["before"].astype(np.int64), own["windows"].astype(np.int64)
        most = int(before.max())
        after = windows + length - 1 - before
        ahead, behind = np.zeros((len(own), length), np.uint8), np.zeros((len(own), max(1, most)), np.uint8)
        rows = np.repeat(np.arange(len(own)), after)
        ahead[rows, spread(np.zeros(len(own), np.int64), after)] = text[spread(begins + before, after)]
        rows = np.repeat(np.arange(len(own)), before)
        back = spread(np.zeros(len(own), np.int64), before)
        behind[rows, back] = text[(begins + before)[rows] - 1 - back]
        (order_ahead, shared_ahead), (order_behind, shared_behind) = deep_shallow_order(ahead), deep_shallow_order(behind)
        runs_ahead, runs_behind = np.empty(len(own), np.int64), np.empty(len(own), np.int64)
        for left in range(most + 1):  # windows that begin `left` bytes before the anchor
            valid = np.flatnonzero((before >= left) & (before - left < windows))
            if len(valid) > 1:
                runs_ahead[order_ahead] = np.cumsum(shared_ahead < length - left)
                runs_behind[order_behind] = np.cumsum(shared_behind < left)
                run = runs_ahead[valid] * (len(own) + 1) + runs_behind[valid]
                least, of = _smallest(run, own["doc"][valid])
                earlier = own["doc"][valid][least][of] < own["doc"][valid]
                hit = valid[earlier]
                masks[mixed[hit]] |= np.uint32(1) << (before[hit] - left).astype(np.uint32)
    return np.where(distinct["doc"][which] < contexts["doc"], np.uint32(0xFFFFFFFF), masks[which])


def remove_earlier_text(
    docs: DataFrame, length: int = 50, anchor: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the UTF-8 bytes that stay.

    A byte goes when a string of `length` bytes that covers it also starts in a
    document with a smaller id.  Strings are judged on the input and never cross
    documents.  anchor is the length of the strings that windows are found by; up
    to 31 bytes shorter than length.

    A null or empty text has no bytes.  A null id counts as larger than all others.
    Rows that share an id do not remove each other's text.  An empty table gives an
    empty result.  Other columns are not read.
    """
    if not 0 <= length - anchor <= 31:
        raise ValueError("anchor must be up to 31 bytes shorter than length")
    ship_package(docs.sparkSession)
    texts, parts = dealt(docs, id_column, text_column)

    def numbers(rows: pa.Table) -> np.ndarray:
        return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def slices(rows: pa.Table):
        ids = numbers(rows)
        for row, data, offsets in text_slices(rows["text"], SOUGHT_BYTES):
            found = Contexts(data, offsets, length, anchor)
            yield data, offsets, found, ids[row + np.searchsorted(offsets, found.first, "right") - 1]

    def anchor_keys(key: tuple, rows: pa.Table) -> pa.Table:
        return keys_of_part(key, [np.unique(found.anchors, return_counts=True) for _, _, found, _ in slices(rows)], parts)

    def contexts_of(key: tuple, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        known, listed, pieces, hashes = KeySet(repeated), [np.empty(0, CONTEXT)], [], [np.empty((0, 2), np.uint64)]
        for data, _, found, ids in slices(rows):
            own = np.flatnonzero(known.holds(found.anchors))
            own = own[_smallest(found.keys[own], ids[own])[0]]
            context = np.empty(len(own), CONTEXT)
            context["doc"] = ids[own]
            hashes.append(np.column_stack([found.keys[own], found.anchors[own]]))
            context["before"], context["windows"] = found.at[own] - found.first[own], found.last[own] - found.first[own] + 1
            listed.append(context)
            pieces.append(data[spread(found.first[own], context["windows"].astype(np.int64) + length - 1)])
        contexts, text = np.concatenate(listed), np.concatenate([np.empty(0, np.uint8), *pieces])
        keys, anchors = np.concatenate(hashes).T
        del known, listed, pieces, hashes
        sizes = contexts["windows"].astype(np.int64) + length - 1
        starts = np.cumsum(sizes) - sizes
        chosen = _smallest(keys, contexts["doc"])[0]
        chosen = chosen[np.argsort(anchors[chosen], kind="stable")]
        bounds = bucket_bounds(anchors[chosen], parts)
        used = np.flatnonzero(np.diff(bounds)).tolist()
        groups = [chosen[bounds[b] : bounds[b + 1]] for b in used]
        ends = np.cumsum([0, *(int(sizes[g].sum()) for g in groups)])
        sent = np.empty(ends[-1], np.uint8)  # filled in place, as the texts of a part's contexts are several times its own
        for g, begin, end in zip(groups, ends[:-1], ends[1:]):
            sent[begin:end] = text[spread(starts[g], sizes[g])]
        return pa.table(
            {
                "bucket": pa.array(used, pa.int32()),
                "part": pa.array([key[0].as_py()] * len(used), pa.int32()),
                "contexts": pa.array([contexts[g].tobytes() for g in groups], pa.binary()),
                "text": pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(sent)]),
            }
        )

    def compare(rows: pa.Table) -> pa.Table:
        each = [np.frombuffer(c.as_py(), CONTEXT) for c in rows["contexts"]]
        texts = [np.frombuffer(t.as_buffer(), np.uint8) for t in rows["text"]]
        keys, anchors, starts, done = [], [], [], 0
        for contexts, text in zip(each, texts):
            sizes = contexts["windows"].astype(np.int64) + length - 1
            begins = np.cumsum(sizes) - sizes
            hashes = RangeHash.of_bytes(text)
            keys.append(hashes.hashes(begins, begins + sizes))
            anchors.append(hashes.hashes(begins + contexts["before"], begins + contexts["before"] + anchor))
            starts.append(begins + done)
            done += len(text)
        contexts, text = np.concatenate(each), np.concatenate(texts)
        keys, anchors, starts = np.concatenate(keys), np.concatenate(anchors), np.concatenate(starts)
        answers = np.empty(len(contexts), ANSWER)
        answers["key"] = keys
        order, low = np.argsort(anchors, kind="stable"), 0
        while low < len(order):
            last = order[min(low + SORTED_CONTEXTS, len(order)) - 1]
            high = int(np.searchsorted(anchors, anchors[last], "right", sorter=order))
            some = order[low:high]
            answers["earlier"][some] = earlier_windows(contexts[some], keys[some], anchors[some], starts[some], text, length)
            low = high
        own = np.split(answers, np.cumsum([len(c) for c in each])[:-1])
        hits = [(part, a[a["earlier"] > 0].tobytes()) for part, a in zip(rows["part"].to_pylist(), own) if a["earlier"].any()]
        return pa.table({"part": pa.array([p for p, _ in hits], pa.int32()), "answers": pa.array([a for _, a in hits], pa.binary())})

    def keep(rows: pa.Table, answered: pa.Table) -> pa.Table:
        answers = np.frombuffer(b"".join(a.as_py() for a in answered["answers"]), ANSWER)
        answers = np.append(answers[np.argsort(answers["key"])], np.zeros(1, ANSWER))
        every = list(slices(rows))
        join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays])
        keys, ids = join([f.keys for _, _, f, _ in every], np.uint64), join([i for *_, i in every], np.int64)
        least, which = _smallest(keys, ids)
        at = np.searchsorted(answers["key"][:-1], keys)
        masks = np.where(answers["key"][at] == keys, answers["earlier"][at], np.uint32(0))
        masks[ids[least][which] < ids] = 0xFFFFFFFF  # a smaller document of this very part holds the whole context
        totals, removed, spans, kept, done = [], [], [], [], 0
        for data, offsets, found, _ in every:
            own, done = masks[done : done + len(found.first)], done + len(found.first)
            hit = np.flatnonzero(own)
            counts = found.last[hit] - found.first[hit] + 1
            nth = spread(np.zeros(len(hit), np.int64), counts)
            starts = (np.repeat(found.first[hit], counts) + nth)[(np.repeat(own[hit], counts) >> nth.astype(np.uint32)) & 1 == 1]
            steps = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + length, minlength=len(data) + 1)
            gone = np.cumsum(steps)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            begins[heads] = gone[heads]
            before, runs = np.append(0, np.cumsum(gone))[offsets], np.append(0, np.cumsum(begins))[offsets]
            totals.append(np.diff(offsets))
            removed.append(np.diff(before))
            spans.append(np.diff(runs))
            rest, ends = data[~gone].tobytes(), (offsets - before).tolist()
            kept += [rest[a:b] for a, b in zip(ends[:-1], ends[1:])]
        columns = {n: pa.array(join(v, np.int64), pa.int64()) for n, v in (("n_bytes", totals), ("n_removed", removed), ("n_spans", spans))}
        return pa.table({"doc_id": rows["doc_id"], **columns, "kept": pa.array(kept, pa.binary())})

    grouped = texts.groupBy("part")
    shared = shared_keys(grouped.applyInArrow(anchor_keys, KEYS_SCHEMA))
    contexts = grouped.cogroup(shared.groupBy("part")).applyInArrow(contexts_of, CONTEXTS_SCHEMA)
    answers = contexts.groupBy("bucket").applyInArrow(compare, ANSWERS_SCHEMA)
    return grouped.cogroup(answers.groupBy("part")).applyInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def earlier_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document an earlier one holds already, with a digest of the rest."""
    cleaned = remove_earlier_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
