"""Benchmark decontamination with a positional inverted index of the corpus.

The index is a table of shards.  A shard lists, for each term of its documents,
the ascending positions at which the term stands.  A phrase is found by taking
the postings of its rarest term, shifting each list back by the term's place in
the phrase, and intersecting lists until one start or none is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package, written
from riskweave.llm.row_keys import ROW_KEY, with_row_keys, without_rows
from riskweave.llm.text_arrays import LOWER, WORD_BYTES, RangeHash, text_slices, word_bounds

#: Bytes of text in one shard of the index; a longer text has a shard of its own.
SHARD_BYTES = 4 << 20
#: Characters of test items that are sent to the executors at once; more items take more passes.
MOST_ITEM_CHARS = 32_000_000

INDEX_SCHEMA = "shard long, doc_ids array<long>, doc_begins binary, terms binary, ends binary, positions binary"


def term_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all lower-cased words, and for each text the number of words before it."""
    starts, ends, before = word_bounds(WORD_BYTES[data], offsets)
    return RangeHash.of_bytes(LOWER[data]).hashes(starts, ends), before


def _codes_of(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        codes, before = term_codes(data, offsets)
        found += np.split(codes, before[1:-1])
    return found


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", terms: np.ndarray | None = None) -> DataFrame:
    """Write the positional index of all whole texts.

    With terms (sorted codes) only their postings are stored, which is all that a
    known set of phrases can look up.  Positions leave a gap between documents.
    """
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"], SHARD_BYTES):
                codes, before = term_codes(data, offsets)
                texts = len(before) - 1
                places = np.arange(len(codes)) + np.repeat(np.arange(texts), np.diff(before))
                if terms is not None:
                    known = terms[np.minimum(np.searchsorted(terms, codes), len(terms) - 1)] == codes if len(terms) else np.zeros(len(codes), bool)
                    codes, places = codes[known], places[known]
                order = np.argsort(codes, kind="stable")
                codes = codes[order]
                last = np.append(codes[1:] != codes[:-1], True)[: len(codes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int64()),
                        pa.array([batch["doc_id"].slice(row, texts).to_pylist()], pa.list_(pa.int64())),
                        *(
                            pa.array([x.tobytes()], pa.binary())
                            for x in (
                                (before + np.arange(texts + 1)).astype("<i8"),
                                codes[last].astype("<u8"),
                                (np.flatnonzero(last) + 1).astype("<i8"),
                                places[order].astype("<i4"),
                            )
                        ),
                    ],
                    ["shard", "doc_ids", "doc_begins", "terms", "ends", "positions"],
                )
                shard += 1

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return written(source.mapInArrow(shards, INDEX_SCHEMA), "positional-index")


class Shard:
    """The postings of one row of the index."""

    def __init__(self, row: dict) -> None:
        self.begins = np.frombuffer(row["doc_begins"], "<i8")
        self.terms = np.frombuffer(row["terms"], "<u8")
        self._ends = np.append(0, np.frombuffer(row["ends"], "<i8"))
        self._positions = np.frombuffer(row["positions"], "<i4")

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Places of the codes in the list of terms, or -1."""
        if not len(self.terms):
            return np.full(codes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        return np.where(self.terms[at] == codes, at, -1)

    def sizes(self, terms: np.ndarray) -> np.ndarray:
        return self._ends[terms + 1] - self._ends[terms]

    def postings(self, term: int) -> np.ndarray:
        return self._positions[self._ends[term] : self._ends[term + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Positions at which the terms stand one after another."""
        order = np.argsort(self.sizes(terms), kind="stable").tolist()
        starts = self.postings(terms[order[0]]) - order[0]
        for place in order[1:]:
            if not len(starts):
                break
            there = self.postings(terms[place])
            at = np.minimum(np.searchsorted(there, starts + place), len(there) - 1)
            starts = starts[there[at] == starts + place]
        return starts

    def near(self, terms: np.ndarray, within: int) -> np.ndarray:
        """Positions that begin a stretch of at most `within` words of one document with all the terms."""
        lists = [self.postings(t) for t in terms]
        starts = np.unique(np.concatenate(lists))
        limits = np.minimum(starts + within, self.begins[self.documents(starts) + 1])
        for there in lists:
            following = np.append(there, np.iinfo(np.int32).max)[np.searchsorted(there, starts)]
            starts, limits = starts[following < limits], limits[following < limits]
        return starts

    def documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, positions, "right") - 1


def proximity_matches(index: DataFrame, phrase: str, within: int) -> DataFrame:
    """(doc_id, position): words of the index from which all words of the phrase follow within a stretch."""
    codes = np.unique(np.concatenate([np.empty(0, np.uint64), *_codes_of([phrase])]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                terms = shard.find(codes)
                if len(terms) and (terms >= 0).all():
                    found = shard.near(terms, within)
                    at = shard.documents(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][i] for i in at], pa.int64()), pa.array(found - shard.begins[at])], ["doc_id", "position"]
                    )

    return index.mapInArrow(search, "doc_id long, position long")


def _windows(items: list[tuple[str, np.ndarray]], words: int) -> dict[int, tuple[np.ndarray, list[np.ndarray]]]:
    """Distinct windows by length: a matrix of codes, and the items that hold each window."""
    rows, owners = defaultdict(list), defaultdict(list)
    for number, (_, codes) in enumerate(items):
        if len(codes):
            size = min(words, len(codes))
            windows = np.lib.stride_tricks.sliding_window_view(codes, size)
            rows[size].append(windows)
            owners[size].append(np.full(len(windows), number))
    found = {}
    for size in rows:
        distinct, which = np.unique(np.concatenate(rows[size]), axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        found[size] = distinct, np.split(np.concatenate(owners[size])[order], np.cumsum(np.bincount(which.ravel()))[:-1])
    return found


def _search_items(index: DataFrame, items: list[tuple[str, np.ndarray]], words: int) -> DataFrame:
    """(shard, doc, items, hits): documents with the items whose windows occur in them and the words that those cover."""
    names = [name for name, _ in items]
    windows = _windows(items, words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, owners, hits = Shard(row), defaultdict(set), defaultdict(set)
                for size, (codes, held_by) in windows.items():
                    terms = shard.find(codes)
                    for w in np.flatnonzero((terms >= 0).all(axis=1)).tolist():
                        starts = shard.phrase(terms[w])
                        for doc, start in zip(shard.documents(starts).tolist(), starts.tolist()):
                            owners[doc].update(held_by[w].tolist())
                            hits[doc].update(range(start, start + size))
                docs = sorted(owners)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(docs), pa.int64()),
                        pa.array(docs, pa.int32()),
                        pa.array([[names[i] for i in owners[d] if names[i] is not None] for d in docs], pa.list_(pa.string())),
                        pa.array([list(hits[d]) for d in docs], pa.list_(pa.int64())),
                    ],
                    ["shard", "doc", "items", "hits"],
                )

    return index.select("shard", "doc_ids", "doc_begins", "terms", "ends", "positions").mapInArrow(
        search, "shard long, doc int, items array<string>, hits array<long>"
    )


def contamination(
    docs: DataFrame, tests: DataFrame, words: int = 10, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids as strings) and contaminated.

    A window is a run of `words` words of a test item; a shorter item is one window.
    Document words inside any occurrence of a window are hit.

    A null, empty or wordless text has no words and no hits, in documents as in
    items.  An item without an id marks documents but is not listed.  Repeated
    rows are searched one by one.  An empty document table gives an empty result,
    an empty test table marks nothing.  Other columns are not read.
    """
    blocks, block, size = [], [], 0
    for item in tests.select(F.col(item_column).cast("string"), F.col(item_text_column)).toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size >= MOST_ITEM_CHARS:
            blocks, block, size = [*blocks, block], [], 0
    coded = [list(zip([i for i, _ in b], _codes_of([t for _, t in b]))) for b in [*blocks, block]]
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(codes for _, codes in coded[0])])) if len(coded) == 1 else None
    index = build_index(docs, id_column, text_column, terms)

    matches = _search_items(index, coded[0], words)
    for items in coded[1:]:
        matches = matches.union(_search_items(index, items, words))
    found = matches.groupBy("shard", "doc").agg(  # at most one row per pass over the items
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.diff(np.frombuffer(row["doc_begins"], "<i8")) - 1
                columns = [[row["shard"]] * len(counts), range(len(counts)), row["doc_ids"], counts]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "doc", "doc_id", "n_words"])

    documents = index.select("shard", "doc_ids", "doc_begins").mapInArrow(listed, "shard long, doc int, doc_id long, n_words long")
    return documents.join(found, ["shard", "doc"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark window occurs, with all columns.

    Every row is judged by itself, also when its id is null or repeated.
    """
    keyed = with_row_keys(docs)
    found = contamination(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column=ROW_KEY)
    return without_rows(keyed, found.filter("contaminated").withColumnRenamed("doc_id", ROW_KEY), "contaminated")
