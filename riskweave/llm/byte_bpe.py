"""Byte-level BPE encoding and decoding.

Every distinct word of the corpus is encoded once: Spark's higher-order functions
fold the ranked merges over the word's bytes, reading the ranks from a literal
table.  Documents then copy the ids of their words.  Decoding joins the byte
pieces of the ids.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package, written
from riskweave.llm.parts import dealt
from riskweave.llm.text_arrays import RangeHash, spread, text_slices

#: The fold takes time in proportion to the square of a word's length; longer words are merged by the tokenizer library.
MOST_FOLDED_BYTES = 64
#: Distinct words that are sent to every executor at most, about 17 bytes each; beyond, each part of the corpus gets its own words.
MOST_SENT_WORDS = 4_000_000

#: Bytes of text or ids that are looked up at once, in a process that also holds the vocabulary.
LOOK_UP_BYTES = 1 << 18
#: Words are packed by the first bits of their hashes, which spread them evenly.
RANGE_BITS = 6
PACKED_SCHEMA = pa.schema([("range", pa.int32()), ("hashes", pa.binary()), ("ends", pa.binary()), ("ids", pa.binary()), ("wide", pa.bool_())])

ENCODED_SCHEMA = "doc_id long, ids binary, decoded binary"

LETTER, NUMBER, OTHER, SPACE = range(4)
#: Characters with the White_Space property.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, space or other, for every code point."""
    kinds = np.fromiter((({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[_SPACES] = SPACE
    return kinds


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the words of all texts begin, and for each text the number of words before it.

    Words are runs of letters, of digits or of other signs, each with one space
    before it; contractions such as 's; and what is left of white space.  Every
    byte belongs to a word.
    """
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    kinds = _kinds()[chars]
    edges = np.searchsorted(at, offsets)
    first = np.zeros(len(chars) + 4, dtype=bool)
    first[edges] = True
    begins = first[: len(chars)].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands apart from the rest; a plain space joins the word.
    after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~first[1 : len(chars)]) + 1
    begins[after - 1] = True
    begins[after[chars[after - 1] == 0x20]] = False
    # Contractions: an apostrophe that begins a word, with its letters.
    marks = np.flatnonzero(begins & (chars == ord("'")))
    ahead = np.append(chars, np.zeros(3, np.uint32))
    one, two = ahead[marks + 1], ahead[marks + 2]
    in_text = ~first[marks + 1]
    single = in_text & np.isin(one, [ord(c) for c in "stmd"])
    double = in_text & ~first[marks + 2] & np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    begins = np.append(begins, np.zeros(4, bool))
    begins[marks[single | double] + 1] = False
    begins[marks[double] + 2] = False
    begins[marks[single] + 2] = True
    begins[marks[double] + 3] = True
    starts = at[np.flatnonzero(begins[: len(chars)])]
    return starts, np.searchsorted(starts, offsets)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ids from a file of base64 pieces with ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class RankTable:
    """Which two neighbouring ids merge into which id, as one literal array.

    The row of a left id is laid over the array at an offset where its entries
    fall into free places; an entry names its left id, so a lookup is one read.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        rows: dict[int, dict[int, int]] = defaultdict(dict)
        for piece, merged in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    rows[left][right] = merged
        ids = max(ranks.values()) + 1
        self.bits = ids.bit_length()
        room = 1 << (2 * sum(map(len, rows.values())) + ids).bit_length()
        entries = np.zeros(room + ids, dtype=np.int64)
        free, offsets, tries = np.ones(room + ids, dtype=bool), np.zeros(ids, dtype=np.int64), np.random.default_rng(5)
        for left in sorted(rows, key=lambda i: (-len(rows[i]), i)):
            rights = np.fromiter(rows[left], np.int64)
            offset = int(tries.integers(room))
            while not free[rights + offset].all():
                offset = int(tries.integers(room))
            free[rights + offset], offsets[left] = False, offset
            entries[rights + offset] = ((left + 1) << self.bits) + np.fromiter(rows[left].values(), np.int64)
        self._entries, self._offsets = self._literal(entries, "array<bigint>"), self._literal(offsets, "array<int>")

    @staticmethod
    def _literal(values: np.ndarray, kind: str) -> Column:
        return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(kind)

    def _merged(self, left: Column, right: Column) -> Column:
        """The merged id, or a number beyond all ids."""
        return F.get(self._entries, F.get(self._offsets, left) + right).bitwiseXOR(F.shiftleft(left.cast("long") + 1, self.bits))

    def fold(self, ids: Column) -> Column:
        """Merge the neighbours with the lowest rank, leftmost first, until none merge."""

        def let(value: Column, use) -> Column:
            return F.get(F.transform(F.array(value), use), F.lit(0))

        def merge_at(ids: Column, merged: Column, place: Column) -> Column:
            return F.concat(F.slice(ids, F.lit(1), place - 1), F.array(merged.cast("int")), F.slice(ids, place + 2, F.size(ids)))

        def step(ids: Column, _: Column) -> Column:
            def best(found: Column) -> Column:
                return let(
                    F.array_min(found),
                    lambda low: F.when(low >= 1 << self.bits, ids).otherwise(
                        let(F.array_position(found, low).cast("int"), lambda place: merge_at(ids, low, place))
                    ),
                )

            return F.when(F.size(ids) < 2, ids).otherwise(let(F.zip_with(ids, F.slice(ids, F.lit(2), F.size(ids)), self._merged), best))

        return F.aggregate(F.slice(ids, F.lit(2), F.greatest(F.size(ids), F.lit(1))), ids, step)


class Vocabulary:
    """Ids of distinct words, as packed rows that each hold one range of word hashes, in ascending order.

    The rows are looked up as they arrived; nothing is sorted or copied, since every
    process that encodes texts holds all of them.
    """

    def __init__(self, rows: list[dict]) -> None:
        self._rows = rows

    def _ids_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ascending distinct words, and how many each word has."""
        ids, counts, done = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], 0
        for row in self._rows:
            hashes = np.frombuffer(row["hashes"], "<u8")
            until = int(np.searchsorted(words, hashes[-1], "right")) if len(hashes) else done
            if until > done:
                at, ends = np.searchsorted(hashes, words[done:until]), np.frombuffer(row["ends"], "<u4")
                starts = ends[at].astype(np.int64)
                counts.append(ends[at + 1] - starts)
                ids.append(np.frombuffer(row["ids"], "<u4" if row["wide"] else "<u2")[spread(starts, counts[-1])].astype(np.uint32))
                done = until
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and for each text the number of ids before it."""
        starts, before = word_pieces(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), before
        words, which = np.unique(RangeHash.of_bytes(data).hashes(starts, np.append(starts[1:], len(data))), return_inverse=True)
        ids, counts = self._ids_of(words)
        each = counts[which]
        return ids[spread((np.cumsum(counts) - counts)[which], each)], np.append(0, np.cumsum(each))[before]


def _new_words(texts: pa.ChunkedArray | pa.Array, seen: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words that have not been seen yet, slice by slice, with all hashes seen so far."""
    for _, data, offsets in text_slices(texts):
        starts, _ = word_pieces(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first = np.unique(RangeHash.of_bytes(data).hashes(starts, ends), return_index=True)
        new = np.append(seen, np.uint64(0))[np.searchsorted(seen, hashes)] != hashes
        raw = data.tobytes()
        seen = np.sort(np.concatenate([seen, hashes[new]]), kind="stable")
        yield [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], seen


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(word, ids) for distinct words given as the ids of their bytes (pieces); ids are little-endian unsigned 32-bit integers."""
    bytes_of = np.zeros(max(ranks.values()) + 1, dtype=np.uint8)
    bytes_of[_byte_ids(ranks)] = np.arange(256)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        whole = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            merged = batch["merged"]
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(merged), 0).to_numpy())) * 4
            raw = merged.flatten().to_numpy().astype("<u4").tobytes()
            packed = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            letters, at = bytes_of[batch["pieces"].flatten().to_numpy()].tobytes(), np.cumsum(pc.list_value_length(batch["pieces"]).to_numpy()).tolist()
            words = [letters[a:b] for a, b in zip([0, *at], at)]
            for i, word in enumerate(words):
                known = ranks.get(word)  # a word that is a piece itself is never taken apart
                if known is not None or len(word) > MOST_FOLDED_BYTES:
                    ids = whole.encode_ordinary(word.decode("utf-8", "replace")) if known is None else [known]
                    packed[i] = np.array(ids, dtype="<u4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(packed, pa.binary())], ["word", "ids"])

    merged = F.when(F.size("pieces") <= MOST_FOLDED_BYTES, RankTable(ranks).fold(F.col("pieces")))
    return words.select("pieces", merged.alias("merged")).mapInArrow(finish, "word binary, ids binary")


def _byte_ids(ranks: dict[bytes, int]) -> np.ndarray:
    return np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)


def _word_hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hashes = [RangeHash.of_bytes(data).hashes(offsets[:-1], offsets[1:]) for _, data, offsets in text_slices(words)]
    return np.concatenate([np.empty(0, np.uint64), *hashes])


def _packed(hashes: np.ndarray, ids: pa.ChunkedArray) -> dict:
    """Word hashes in ascending order, where the ids of each word end, and all ids, as byte strings; ids take two bytes where they can."""
    order = np.argsort(hashes)
    texts = ids.take(pa.array(order)).to_pylist()
    joined = np.frombuffer(b"".join(texts), "<u4")
    wide = bool(len(joined) and joined.max() > 0xFFFF)
    return {
        "hashes": hashes[order].astype("<u8").tobytes(),
        "ends": np.append(0, np.cumsum([len(i) // 4 for i in texts])).astype("<u4").tobytes(),
        "ids": joined.astype("<u4" if wide else "<u2").tobytes(),
        "wide": wide,
    }


def packed_words(vocabulary: DataFrame) -> list[dict]:
    """The rows of a :class:`Vocabulary` from a table of distinct words (word, ids); Spark sorts and packs each range of hashes by itself."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _word_hashes(batch["word"])
            ranges = pa.array((hashes >> np.uint64(64 - RANGE_BITS)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([ranges, pa.array(hashes.view(np.int64)), batch["ids"]], ["range", "hash", "ids"])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([{"range": key[0].as_py(), **_packed(rows["hash"].to_numpy().view(np.uint64), rows["ids"])}], PACKED_SCHEMA)

    by_range = vocabulary.mapInArrow(hashed, "range int, hash long, ids binary").groupBy("range")
    packed = by_range.applyInArrow(pack, "range int, hashes binary, ends binary, ids binary, wide boolean")
    rows = sorted(packed.toLocalIterator(), key=lambda row: row["range"])
    return [{name: row[name] if name == "wide" else bytes(row[name]) for name in ("hashes", "ends", "ids", "wide")} for row in rows]


def _encoded(doc_ids: pa.Array, texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(texts, LOOK_UP_BYTES):
        ids, before = vocabulary.encode(data, offsets)
        raw = ids.astype("<u4").tobytes()
        own = [raw[4 * a : 4 * b] for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
        yield pa.RecordBatch.from_arrays([doc_ids.slice(row, len(own)), pa.array(own, pa.binary())], ["doc_id", "ids"])


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text", most_sent: int = MOST_SENT_WORDS) -> DataFrame:
    """One row per document: doc_id, ids and decoded, the bytes that the ids give back.

    ids are little-endian unsigned 32-bit integers, without special tokens.

    A null or empty text has no ids.  Null ids and repeated rows are encoded like
    any other; an empty table gives an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ranks = read_ranks(ranks_file)
    byte_ids, joiner = _byte_ids(ranks), PieceJoiner(ranks)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for words, seen in _new_words(batch["text"], seen):
                ends = pa.array(np.append(0, np.cumsum([len(w) for w in words])), pa.int32())
                pieces = pa.ListArray.from_arrays(ends, pa.array(byte_ids[np.frombuffer(b"".join(words), np.uint8)]))
                yield pa.RecordBatch.from_arrays([pieces], ["pieces"])

    words = source.select("text").mapInArrow(list_words, "pieces array<int>").distinct()
    vocabulary = written(encode_words(words, ranks), "encoded-words")
    if vocabulary.count() <= most_sent:
        sent = spark.sparkContext.broadcast(Vocabulary(packed_words(vocabulary)))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for encoded in _encoded(batch["doc_id"], batch["text"], sent.value):
                    yield from joiner.decoded(encoded)

        return source.mapInArrow(look_up, ENCODED_SCHEMA)

    texts, _ = dealt(docs, id_column, text_column)

    def part_words(key: tuple, rows: pa.Table) -> pa.Table:
        found = [w for words, _ in _new_words(rows["text"], np.empty(0, np.uint64)) for w in words]
        return pa.table({"part": pa.array([key[0].as_py()] * len(found), pa.int32()), "word": pa.array(found, pa.binary())})

    def look_up_part(rows: pa.Table, own: pa.Table) -> pa.Table:
        encoded = _encoded(rows["doc_id"].combine_chunks(), rows["text"].combine_chunks(), Vocabulary([_packed(_word_hashes(own["word"]), own["ids"])]))
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])
        return pa.Table.from_batches([batch for some in encoded for batch in joiner.decoded(some)], schema)

    grouped = texts.groupBy("part")
    wanted = grouped.applyInArrow(part_words, "part int, word binary").distinct().join(vocabulary, "word").select("part", "word", "ids")
    return grouped.cogroup(wanted.groupBy("part")).applyInArrow(look_up_part, ENCODED_SCHEMA)


class PieceJoiner:
    """Decodes ids by joining their byte pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self._bytes, self._sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        self._places = np.cumsum(self._sizes) - self._sizes

    def decoded(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch (doc_id, ids) with the column decoded."""
        for row, data, offsets in text_slices(batch["ids"], LOOK_UP_BYTES):
            ids = np.frombuffer(data.tobytes(), "<u4")
            counts = self._sizes[ids]
            raw = self._bytes[spread(self._places[ids], counts)].tobytes()
            ends = np.append(0, np.cumsum(counts))[offsets // 4].tolist()
            texts = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, len(texts)) for c in ("doc_id", "ids")), texts], ["doc_id", "ids", "decoded"])


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add the column decoded, the joined byte pieces of each document's ids (doc_id, ids)."""
    joiner = PieceJoiner(read_ranks(ranks_file))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from joiner.decoded(batch)

    return encoded.select("doc_id", "ids").mapInArrow(join, ENCODED_SCHEMA)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each document and the bytes decoded from them.

    The rank file is taken from the folder TOKENIZER_DIR.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode(docs, ranks_file)


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens per document, with digests of the ids and of the text decoded from them."""
    return encode_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
