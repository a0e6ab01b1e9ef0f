"""Exact de-duplication of documents whose texts differ in white space only.

Every partition of the corpus counts its text fingerprints in a counting
quotient filter.  The filters merge by ranges of quotients, and only documents
whose fingerprint was counted more than once have their texts compared byte by
byte.  Unique texts, the bulk of a corpus, never leave their partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import broadcast_if_small, ship_package, target_partitions, written
from riskweave.llm import quotient_filter
from riskweave.llm.row_keys import ROW_KEY, keep_first_of_group, with_row_keys
from riskweave.llm.text_arrays import text_slices

_DROPPED = b" \t\n\v\f\r"


def _normalised(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts without ASCII white space), a few megabytes at a time."""
    for first, data, offsets in text_slices(column):
        raw, ends = data.tobytes(), offsets.tolist()
        yield first, [raw[a:b].translate(None, _DROPPED) for a, b in zip(ends, ends[1:])]


def _fingerprint(text: bytes, bits: int) -> int:
    return xxhash.xxh3_64_intdigest(text) >> (64 - bits) << (64 - bits)


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fingerprint_bits: int = 64) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal
    when they have the same bytes after ASCII white space is deleted.  Of equal
    texts the longest original stays, then the smallest id.

    A null text counts as empty, and all empty texts are equal.  A null id never
    stands for a group that has another id.  Rows that share an id are counted
    one by one and are all kept when their id stays.  An empty table gives an
    empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _normalised(batch["text"]):
                hashes = [hashlib.sha256(text).hexdigest() for text in texts]
                prints = _signed([_fingerprint(text, fingerprint_bits) for text in texts])
                ids = batch["doc_id"].slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, prints, pa.array(hashes, pa.string())], ["doc_id", "fingerprint", "text_sha256"])

    documents = written(source.mapInArrow(digests, "doc_id long, fingerprint long, text_sha256 string"), "text-digests")
    repeated = written(repeated_fingerprints(documents, "fingerprint"), "repeated-fingerprints")

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _normalised(batch["text"]):
                rows = batch.slice(first, len(texts))
                lengths = pc.fill_null(pc.utf8_length(rows["text"]), 0).cast(pa.int64())
                prints = _signed([_fingerprint(text, fingerprint_bits) for text in texts])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], prints, lengths, pa.array(texts, pa.binary())], ["doc_id", "fingerprint", "n_chars", "content"])

    suspects = source.mapInArrow(whole_texts, "doc_id long, fingerprint long, n_chars long, content binary").join(
        broadcast_if_small(repeated.select("fingerprint")), "fingerprint"
    )
    # ~id falls as the id grows, so the greatest triple is the longest text with an id, and of these the smallest id.
    groups = (
        suspects.groupBy("fingerprint", "content")
        .agg(F.count("*").alias("group_size"), F.max(F.struct(F.col("doc_id").isNotNull().alias("named"), "n_chars", F.bitwise_not("doc_id").alias("back"))).alias("best"))
        .filter("group_size > 1")
        .select(F.sha2("content", 256).alias("text_sha256"), "group_size", F.bitwise_not("best.back").alias("keep_id"))
    )
    return documents.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def repeated_fingerprints(table: DataFrame, column: str) -> DataFrame:
    """Fingerprints counted more than once in the whole table, with their counts."""
    segment_bits = (2 * target_partitions(table.sparkSession)).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [batch[0].to_numpy(zero_copy_only=False) for batch in batches]
        if columns:
            rows = quotient_filter.encode(*quotient_filter.counted(np.concatenate(columns).view(np.uint64)), segment_bits)
            if rows:
                names = ["segment", "occupied", "run_ends", "remainders", "counts"]
                types = [pa.int32()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def merge(rows: pa.Table) -> pa.Table:
        segments = [quotient_filter.decode(*row.values(), segment_bits) for row in rows.to_pylist()]
        prints, counts = quotient_filter.merge(segments)
        return pa.table({"fingerprint": prints[counts > 1].view(np.int64), "copies": counts[counts > 1]})

    filters = table.select(column).filter(F.col(column).isNotNull()).mapInArrow(build, quotient_filter.SEGMENT_SCHEMA)
    return filters.groupBy("segment").applyInArrow(merge, "fingerprint long, copies long")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without exact copies; all columns stay as they are.

    One row of equal texts stays: one with an id if there is any, then the longest
    original, then the smallest id.  Rows that share an id are copies like others.
    """
    keyed = with_row_keys(docs)
    copies = exact_duplicates(keyed, ROW_KEY).filter("not kept").select(F.col("doc_id").alias(ROW_KEY), F.col("keep_id").alias("group"))
    order = [F.col("doc_id").isNull(), -F.coalesce(F.length("text"), F.lit(0)), F.col("doc_id")]
    return keep_first_of_group(keyed, copies, order, "exact-copies")
