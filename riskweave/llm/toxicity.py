"""Toxic documents found by a chain of sparse linear classifiers.

Each category is predicted in turn, and the probabilities of the categories
before it are inputs of its model.  For training, these inputs come from models
that have not seen the document (out-of-fold), so that a later model learns how
far an earlier one can be trusted on new text.

Inputs are how often each word, and each word beginning of five to seven bytes,
stands among a hundred words.  Beginnings catch inflected and compounded insults.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package
from riskweave.llm.row_keys import ROW_KEY, with_row_keys, without_rows
from riskweave.llm.text_arrays import LOWER, WORD_BYTES, RangeHash, text_slices, word_bounds

FEATURE_BITS = 20
BEGINNINGS = (5, 6, 7)
#: Labelled documents used for training at most, picked by a hash of their id.
MOST_LABELLED = 8_000
#: Short texts count as having this many words, so that one word is no high rate.
LEAST_WORDS = 50
MOST_RATE = 3.0
#: Bytes of text whose words are looked up at once; this takes about a hundred times as much memory.
SLICE_BYTES = 1 << 18
FOLDS = 3
PASSES = 5
SPARSITY = 3.0


def _rates(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and rate of everything that occurs; with wanted, of those features only."""
    data = LOWER[data]
    starts, ends, before = word_bounds(WORD_BYTES[data], offsets)
    hashes = RangeHash.of_bytes(data)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    keys = []
    for size in (0, *BEGINNINGS):
        long_enough = ends - starts >= size
        begins = starts[long_enough]
        codes = hashes.hashes(begins, begins + size if size else ends) + np.uint64(size)
        features = (codes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        key = text[long_enough] << FEATURE_BITS | features
        keys.append(key if wanted is None else key[wanted[features]])
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    text = found >> FEATURE_BITS
    rates = np.minimum(MOST_RATE, 100 * counts / np.maximum(LEAST_WORDS, np.diff(before))[text])
    return text, found & ((1 << FEATURE_BITS) - 1), rates


@dataclass
class Link:
    """One classifier of the chain: weights of words, of earlier categories, and the cut for a yes."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float = 0.5


def _probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by follow-the-regularised-leader: useless features end at exactly zero."""
    size = 1 + max((int(f.max()) for f, _ in rows if len(f)), default=0)
    pull, seen = np.zeros(size), np.zeros(size)
    bias_pull = bias_seen = 0.0

    def weigh(pull: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return np.where(np.abs(pull) <= SPARSITY, 0.0, (np.sign(pull) * SPARSITY - pull) / (2 + np.sqrt(seen)))

    order = np.random.default_rng(17)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            p, s = pull[features], seen[features]
            weights, bias = weigh(p, s), -bias_pull / (1 + np.sqrt(bias_seen))
            error = _probability(weights @ values + bias) - labels[i]
            slope = error * values
            grown = s + slope * slope
            pull[features] = p + slope - (np.sqrt(grown) - np.sqrt(s)) * weights
            seen[features] = grown
            bias_pull += error - (np.sqrt(bias_seen + error * error) - np.sqrt(bias_seen)) * bias
            bias_seen += error * error
    return weigh(pull, seen), -bias_pull / (1 + np.sqrt(bias_seen))


def _with_feature(rows: list[tuple[np.ndarray, np.ndarray]], feature: int, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows with one more feature each, as views of two arrays that are given back to the system when done."""
    ends = np.cumsum([0, *(len(f) + 1 for f, _ in rows)]).tolist()
    features, rates = np.full(ends[-1], feature, np.int32), np.empty(ends[-1], np.float32)
    for (own, held), value, begin, end in zip(rows, values, ends, ends[1:]):
        features[begin : end - 1], rates[begin : end - 1], rates[end - 1] = own, held, value
    return [(features[a:b], rates[a:b]) for a, b in zip(ends, ends[1:])]


def _scores(rows: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, bias: float) -> np.ndarray:
    weights = np.append(weights, np.zeros(1))
    return np.array([weights[np.minimum(f, len(weights) - 1)] @ v + bias for f, v in rows])


def _cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The probability above which the out-of-fold F-score is best, precision counting double."""
    order = np.argsort(-scores, kind="stable")
    hits, said = np.cumsum(labels[order]), np.arange(1, len(labels) + 1)
    good = 1.25 * hits / (0.25 * labels.sum() + said)
    best = int(np.argmax(good))
    after = scores[order[best + 1]] if best + 1 < len(order) else scores[order[best]] - 1
    return float(_probability((scores[order[best]] + after) / 2))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> list[Link]:
    """Fit one classifier per 0/1 label column, in the given order.

    At most MOST_LABELLED documents are used.  Rows with a null id or label are
    left out.  A category with one kind of label only is predicted as that kind.
    """
    ship_package(docs.sparkSession)
    complete = labels.select(F.col(id_column).cast("long").alias("doc_id"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)])
    picked = complete.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "doc_id")
    names = [f"label_{i}" for i in range(len(categories))]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                n = len(offsets) - 1
                text, features, rates = _rates(data, offsets)
                bounds = np.searchsorted(text, np.arange(n + 1))
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *[rows[c] for c in names], cut(features.astype("<i4")), cut(rates.astype("<f2"))], ["doc_id", *names, "features", "rates"]
                )

    schema = ", ".join(["doc_id long", *[f"{c} int" for c in names], "features binary", "rates binary"])
    sample = source.mapInArrow(extract, schema).toArrow().sort_by("doc_id")
    rows = [(np.frombuffer(f.as_buffer(), "<i4"), np.frombuffer(r.as_buffer(), "<f2")) for f, r in zip(sample["features"], sample["rates"])]
    chain: list[Link] = []
    fold = np.arange(len(rows)) % FOLDS
    for number, category in enumerate(categories):
        wanted = sample[f"label_{number}"].to_numpy().astype(np.float64)
        if len(set(wanted.tolist())) < 2 or len(rows) < 2 * FOLDS:
            certain = 30.0 if len(wanted) and wanted.mean() > 0.5 else -30.0
            chain.append(Link(category, np.empty(0, np.int64), np.empty(0), np.zeros(number), certain))
            held_out = np.full(len(rows), certain)
        else:
            held_out = np.empty(len(rows))
            for k in range(FOLDS):
                own = [rows[i] for i in np.flatnonzero(fold != k)]
                held_out[fold == k] = _scores([rows[i] for i in np.flatnonzero(fold == k)], *_fit(own, wanted[fold != k]))
            weights, bias = _fit(rows, wanted)
            words = np.flatnonzero(weights[: 1 << FEATURE_BITS])
            earlier = np.zeros(number)
            tail = weights[1 << FEATURE_BITS :][:number]
            earlier[: len(tail)] = tail
            chain.append(Link(category, words, weights[words], earlier, bias, _cut(held_out, wanted)))
        if number + 1 < len(categories):
            rows = _with_feature(rows, (1 << FEATURE_BITS) + number, _probability(held_out))
    return chain


def score_chain(docs: DataFrame, chain: list[Link], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, and for each category its probability and a yes or no.

    A null or empty text has no words and gets the chain's answer for that.  Null
    ids and repeated rows are scored like any other.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    names = [n for link in chain for n in (f"{link.category}_probability", f"is_{link.category}")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(1 << FEATURE_BITS, dtype=bool)
        tables = np.zeros((len(chain), 1 << FEATURE_BITS))
        for table, link in zip(tables, chain):
            used[link.features] = True
            table[link.features] = link.weights
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                n = len(offsets) - 1
                text, features, rates = _rates(data, offsets, used)
                columns, known = [], np.zeros((n, 0))
                for table, link in zip(tables, chain):
                    scores = np.bincount(text, table[features] * rates, minlength=n) + link.bias + known @ link.earlier
                    chance = _probability(scores)
                    columns += [pa.array(chance), pa.array(chance > link.threshold)]
                    known = np.column_stack([known, chance])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n), *columns], ["doc_id", *names])

    schema = ", ".join(["doc_id long", *[f"`{n}` {'boolean' if i % 2 else 'double'}" for i, n in enumerate(names)]])
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(score, schema)


#: Label columns in the order of the chain: poor texts are often abusive, so quality goes first.
CATEGORIES = ("quality", "toxic")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality and toxic, and which ones count as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_chain(docs, train_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the chain does not call toxic, with all columns.

    Every row is judged by itself, also when its id is null or repeated.
    """
    chain = train_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES)
    keyed = with_row_keys(docs)
    return without_rows(keyed, score_chain(keyed, chain, ROW_KEY).filter("is_toxic").withColumnRenamed("doc_id", ROW_KEY), "toxic")
