"""A corpus of token ids on disk in which any token can be read directly.

Ids are stored as directly addressable codes.  Each id is cut into bytes from the
lowest up; level 0 holds the first byte of every id, level 1 the second byte of
those that have one, and so on.  A bitmap per level marks the ids that go on, and
a directory of running counts turns a position on one level into the position
on the next, so reading token i touches one byte per level and decodes no block.

The store is a Parquet table: each row is a block of whole documents in ascending
id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package, target_partitions, written
from riskweave.llm.text_arrays import WHITE_SPACE, RangeHash, text_slices, word_bounds
from riskweave.llm.word_table import WordTable

#: Bits between two entries of a rank directory.
RANK_STEP = 512
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000

STORE_SCHEMA = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " levels array<binary>, continued array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of an array of ids."""
    levels, continued, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & np.uint32(255)).astype(np.uint8).tobytes())
        rest = rest >> np.uint32(8)
        more = rest > 0
        continued.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append(np.append(0, np.cumsum(more)[RANK_STEP - 1 :: RANK_STEP]).astype("<u4").tobytes())
        if not more.any():
            return levels, continued, ranks
        rest = rest[more]


def token_at(levels: list[bytes], continued: list[bytes], ranks: list[bytes], position: int) -> int:
    """The id at a position of a block, read from one byte per level."""
    value = 0
    for level, (low, bits, rank) in enumerate(zip(levels, continued, ranks)):
        value |= low[position] << (8 * level)
        if not bits[position >> 3] >> (position & 7) & 1:
            break
        begin = position // RANK_STEP
        before = int.from_bytes(bits[begin * RANK_STEP // 8 : (position >> 3) + 1], "little")
        before &= (1 << (position - begin * RANK_STEP)) - 1
        position = int.from_bytes(rank[4 * begin : 4 * begin + 4], "little") + before.bit_count()
    return value


def unpack(levels: list[bytes], continued: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, dtype=np.uint32)
    for low, bits in zip(reversed(levels), reversed(continued)):
        above, ids = ids, np.frombuffer(low, np.uint8).astype(np.uint32)
        if len(above):
            more = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(ids), bitorder="little").astype(bool)
            ids[more] |= above << np.uint32(8)
    return ids


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and its ids are copied to every place where
    the word stands.  A full stop or comma after an ASCII letter or digit always
    begins a new piece, so it is cut off there, which leaves fewer distinct words.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known = WordTable()
        self._stops = np.zeros(256, dtype=bool)
        self._stops[list(b".,")] = True
        self._plain = np.zeros(256, dtype=bool)
        self._plain[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = True

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and for each text the number of ids before it."""
        cuts = np.flatnonzero(self._stops[data[1:]] & self._plain[data[:-1]]) + 1
        starts, ends, before = word_bounds(~WHITE_SPACE[data], offsets, cuts)
        distinct, first, which = np.unique(RangeHash.of_bytes(data).hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = WordTable()
        new = self._known.missing(distinct)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            ids = [encoded.ids for encoded in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self._known.add(distinct[new], counts, np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())))
        ids, ends = self._known.ids_of(distinct, which)
        return ids, ends[before]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordEncoder(tokenizer_file)


def write_token_store(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, add end_id to each, and store the ids in ascending id order.

    Returns the store as a table that is read back from its files.  A null or
    empty text holds the end id alone.  Null ids come first, repeated ids stay
    next to each other, and an empty table gives an empty store.  Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = source.repartitionByRange(target_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                ids, before = encoder.encode(data, offsets)
                texts = np.arange(len(before) - 1)
                counts = np.diff(before) + 1
                stored = np.full(len(ids) + len(texts), end_id, dtype=np.uint32)
                stored[np.arange(len(ids)) + np.repeat(texts, counts - 1)] = ids
                levels, continued, ranks = pack(stored)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([total], pa.int64()),
                        pa.array([len(stored)], pa.int64()),
                        pa.array([batch["doc_id"].slice(row, len(texts)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([counts], pa.list_(pa.int64())),
                        *(pa.array([x], pa.list_(pa.binary())) for x in (levels, continued, ranks)),
                    ],
                    ["part", "first_token", "n_tokens", "doc_ids", "doc_tokens", "levels", "continued", "ranks"],
                )
                total += len(stored)

    return written(ordered.mapInArrow(blocks, STORE_SCHEMA), "token-store")


def stored_documents(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids, little-endian unsigned 32-bit, and the number of ids before it."""
    totals = store.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row per partition
    begins = dict(zip([r["part"] for r in totals], np.append(0, np.cumsum([r["n"] for r in totals])).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = unpack(block["levels"], block["continued"]).astype("<u4").tobytes()
                counts = np.array(block["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(counts)
                starts = ends - counts
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                first = begins[block["part"]] + block["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + first), pa.array(counts), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in the store, with a checksum of the ids read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = write_token_store(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return stored_documents(store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
