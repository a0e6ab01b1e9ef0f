"""SimHash near-duplicates found by the neighbours of their fingerprints.

A fingerprint is a majority vote of the hashes of a text's word shingles, so
similar texts differ in few bits.  A fingerprint is entered in the table under
its own value and under the 64 values that differ from it in one bit.  Two
fingerprints within two bits always meet under a value between them, and no
value gathers more than 65 fingerprints, so a large family of near copies gives
links in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.context import ship_package, written
from riskweave.llm.components import connected_components
from riskweave.llm.row_keys import ROW_KEY, keep_first_of_group, with_row_keys


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64 majority bits over the XXH64 of every run of words; 0 for a text without words."""
    words = text.lower().split()  # bytes.lower() and bytes.split() know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0) * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, code): each document's fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(codes, dtype=np.uint64).view(np.int64))], ["doc_id", "code"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(vote, "doc_id long, code long")


def _ball() -> Column:
    """Changes of at most one bit, as masks over the whole fingerprint."""
    masks = [1 << bit for bit in range(64)]
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in [0, *masks]])


def close_codes(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct codes within max_distance (0 to 2) bits of each other.

    Codes under one table value are linked in a chain: any two of them are within
    two bits, so the chain loses no connection.  For a distance of 1 only the
    links to the value itself count.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    table = codes.select("code", F.explode(_ball()).alias("mask")).select("code", F.col("code").bitwiseXOR(F.col("mask")).alias("value"))
    # The code that equals the value comes first, so that each neighbour can be checked against it.
    order = Window.partitionBy("value").orderBy((F.col("code") != F.col("value")).cast("int"), "code")
    other = F.first("code").over(order) if max_distance < 2 else F.lag("code").over(order)
    return (
        table.withColumn("other", other)
        .filter("other is not null and other != code")
        .filter(F.bit_count(F.col("code").bitwiseXOR(F.col("other"))) <= max_distance)
        .select(F.col("code").alias("a"), F.col("other").alias("b"))
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most max_distance
    bits; component_id is the smallest doc_id reachable over any chain of links.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  A null id never names a component that has another id.  Repeated rows
    share a component.  An empty table gives an empty result.  Other columns are
    not read.
    """
    documents = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    codes = written(documents.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = connected_components(close_codes(codes, max_distance)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("code", "component_id")
    return documents.join(named, "code").select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_per_component(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without near copies: one row of each component stays, with all columns.

    It is the one with the smallest id; a null id comes last.  Rows that share an
    id are copies like others.
    """
    keyed = with_row_keys(docs)
    copies = near_duplicates(keyed, ROW_KEY).filter("doc_id != component_id").select(F.col("doc_id").alias(ROW_KEY), F.col("component_id").alias("group"))
    return keep_first_of_group(keyed, copies, [F.col("doc_id").isNull(), F.col("doc_id")], "near-copies")
