"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of four-letter sequences that falls back on shorter ones
in proportion to how many different letters were seen to follow.  Sequences are kept
as sorted hashes, each with its log-probability in every language.  A text gets the
language in which it has the lowest cross-entropy per letter.  How often such answers
are right is learned from labelled documents that the models have not seen, and a
doubtful answer can be rejected.

Letters are lower-cased; everything between words counts as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import ship_package, written
from riskweave.llm.text_arrays import mix, text_slices

ORDER = 4
LETTER_BITS = 16
#: Hashes of one language's sequences of one length have this many bits, which bounds a model whatever the corpus.
HASH_BITS = 20
#: One in this many labelled documents is kept out of the models, to learn how far their answers can be trusted.
CALIBRATION_SHARE = 16
#: Documents used for that at most, picked by a hash of their id.
MOST_CALIBRATED = 10_000
UNKNOWN = "und"
#: Distinct sequences that a task holds before it merges them.
MOST_HELD = 4_000_000

_LAST_LETTER = 0x323AF  # no letters are assigned beyond
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """By code point: the lower-case letter in 16 bits, or 0 for anything else."""
    if not _letters:
        codes = np.zeros(_LAST_LETTER + 2, dtype=np.uint64)
        for point in range(_LAST_LETTER + 1):
            letter = chr(point)
            if letter.isalpha():
                lower = ord(letter.lower()[0])
                codes[point] = max(1, (lower ^ (lower >> LETTER_BITS) * 0x9E37) & 0xFFFF)
        _letters.append(codes)
    return _letters[0]


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four-letter sequence that ends at every letter or space of a batch, and where each text's begin.

    A text begins after three spaces.  A text without letters has no sequences.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    letters = _letter_codes()[np.minimum(points, _LAST_LETTER + 1)]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    follows = np.zeros(len(letters), dtype=bool)
    follows[1:] = (letters[:-1] > 0) & (text[1:] == text[:-1])
    stays = (letters > 0) | follows
    letters, text = letters[stays], text[stays]
    begins = np.searchsorted(text, np.arange(len(offsets)))
    place = np.arange(len(text)) - begins[text]
    found = letters.copy()
    for back in range(1, ORDER):
        earlier = np.where(place[back:] >= back, letters[:-back], np.uint64(0)) if len(letters) > back else letters[:0]
        found[back:] |= earlier << np.uint64(LETTER_BITS * back)
    return found, begins


def _slots(found: np.ndarray) -> np.ndarray:
    return (mix(found + np.uint64(1)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _tail(found: np.ndarray, letters: int) -> np.ndarray:
    return found & np.uint64((1 << LETTER_BITS * letters) - 1)


class HashTable:
    """Sorted hashes with a row of values for each; the last row is for what is not there."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, missing: float) -> None:
        self.hashes = hashes
        self.values = np.vstack([values, np.full((1, values.shape[1]), missing)]).astype(np.float32)

    def find(self, slots: np.ndarray) -> np.ndarray:
        """Row numbers, with the last one for hashes that are not in the table."""
        at = np.searchsorted(self.hashes, np.arange(1 << HASH_BITS)) if len(slots) > 1 << HASH_BITS else None
        at = np.searchsorted(self.hashes, slots) if at is None else at[slots]
        at = np.minimum(at, len(self.hashes) - 1)
        return np.where(self.hashes[at] == slots, at, len(self.hashes)) if len(self.hashes) else np.zeros(len(slots), np.int64)


@dataclass
class Models:
    """Log-probabilities of sequences of 1 to ORDER letters, and the log-weight of falling back behind each context."""

    languages: list[str]
    known: list[HashTable] = field(default_factory=list)
    weights: list[HashTable] = field(default_factory=list)
    trust: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def log_probabilities(self, found: np.ndarray, letters: int = ORDER) -> np.ndarray:
        """One row per sequence, one column per language."""
        table = self.known[letters - 1]
        at = table.find(_slots(_tail(found, letters)))
        result = table.values[at]
        if letters > 1:
            new = np.flatnonzero(at == len(table.hashes))
            if len(new):
                context = self.weights[letters - 1]
                weight = context.values[context.find(_slots(_tail(found[new], letters) >> np.uint64(LETTER_BITS)))]
                result[new] = weight + self.log_probabilities(found[new], letters - 1)
        return result

    def cross_entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability per letter of each text in each language, and the number of letters."""
        found, begins = sequences(data, offsets)
        sums = np.vstack([np.zeros((1, len(self.languages))), np.cumsum(self.log_probabilities(found), axis=0, dtype=np.float64)])[begins]
        counts = np.diff(begins)
        return -np.diff(sums, axis=0) / np.maximum(1, counts)[:, None], counts


def _evidence(entropies: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What tells a sure answer from a doubtful one: the lead over the second language, and the fit."""
    ranked = np.sort(entropies, axis=1)
    lead = (ranked[:, 1] - ranked[:, 0]) * counts if ranked.shape[1] > 1 else counts.astype(float)
    return np.column_stack([np.ones(len(counts)), np.log1p(lead), ranked[:, 0]])


def _trust(evidence: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; a light pull to zero keeps separable cases finite."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (right - chance) - 0.01 * weights
        bend = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.01 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def count_sequences(labelled: DataFrame) -> DataFrame:
    """(letters, lang, hash, sequence, n) over all texts of (lang, text).

    For sequences of ORDER letters n is how often they occur; for shorter ones, how
    many different letters were seen before them.  Sequences that share a hash are
    counted together under the least of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            distinct, at = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
            return distinct, np.bincount(at, np.concatenate([n for _, n in parts]), len(distinct)).astype(np.int64)

        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, data, offsets in text_slices(batch["text"]):
                found, begins = sequences(data, offsets)
                of_text = np.repeat(langs[first : first + len(offsets) - 1], np.diff(begins))
                for lang in set(langs[first : first + len(offsets) - 1]):
                    held[lang].append(np.unique(found[of_text == lang], return_counts=True))
                    if sum(len(f) for f, _ in held[lang]) > MOST_HELD:
                        held[lang] = [merged(held[lang])]
        for lang, parts in held.items():
            distinct, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(distinct.view(np.int64)), pa.array(n)], ["lang", "sequence", "n"])

    longest = labelled.mapInArrow(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    longest = written(longest, "letter-sequences")
    tables, longer = [longest.select(F.lit(ORDER).alias("letters"), "lang", "sequence", "n")], longest
    for letters in range(ORDER - 1, 0, -1):
        tail = F.col("sequence").bitwiseAND(F.lit((1 << LETTER_BITS * letters) - 1))
        longer = longer.groupBy("lang", tail.alias("sequence")).agg(F.count("*").alias("n"))
        tables.append(longer.select(F.lit(letters).alias("letters"), "lang", "sequence", "n"))
    every = tables[0]
    for table in tables[1:]:
        every = every.union(table)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(batch["sequence"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots)], [*batch.schema.names, "hash"])

    slotted = every.mapInArrow(hashed, "letters int, lang string, sequence long, n long, hash long")
    return slotted.groupBy("letters", "lang", "hash").agg(F.min("sequence").alias("sequence"), F.sum("n").alias("n"))


def build_models(counts: DataFrame) -> Models:
    """Turn counted sequences into models.  At most 2^HASH_BITS rows of each language and length reach the driver."""
    table = counts.toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    models = Models(languages)
    for letters in range(1, ORDER + 1):
        rows = table[table["letters"] == letters]
        hashes, first, at = np.unique(rows["hash"].to_numpy(), return_index=True, return_inverse=True)
        found = rows["sequence"].to_numpy().view(np.uint64)
        counts_of = np.zeros((len(hashes), len(languages)))
        counts_of[at, np.searchsorted(languages, rows["lang"].to_numpy())] = rows["n"]
        contexts, behind = np.unique(_slots(found[first] >> np.uint64(LETTER_BITS)), return_inverse=True)
        totals, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(totals, behind, counts_of)
        np.add.at(kinds, behind, counts_of > 0)
        once, twice = (counts_of == 1).sum(axis=0), (counts_of == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
        seen = totals > 0
        weight = np.where(seen, discount * kinds / np.maximum(1, totals), 1.0)
        shorter = np.exp(models.log_probabilities(found[first], letters - 1)) if letters > 1 else 1 / (1 << LETTER_BITS)
        chance = np.where(counts_of > 0, counts_of - discount, 0) / np.maximum(1, totals)[behind] + weight[behind] * shorter
        models.known.append(HashTable(hashes, np.log(chance), np.log(1 / (1 << LETTER_BITS))))
        models.weights.append(HashTable(contexts, np.log(weight), 0.0))
    return models


def _scored(docs: DataFrame, models: Models, keep: dict[str, str]) -> DataFrame:
    """The keep columns with lang_pred (null without letters) and the evidence for it."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, None], dtype=object)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                entropies, counts = models.cross_entropies(data, offsets)
                best = np.where(counts > 0, entropies.argmin(axis=1), len(models.languages))
                rows = batch.slice(first, len(counts))
                evidence = _evidence(entropies, counts).T
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), pa.array(names[best], pa.string()), *map(pa.array, evidence)], [*keep, "lang_pred", "one", "lead", "fit"])

    schema = ", ".join([*(f"{n} {t}" for n, t in keep.items()), "lang_pred string, one double, lead double, fit double"])
    return docs.select(*keep, "text").mapInArrow(score, schema)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", text_column: str = "text") -> Models:
    """Models of all languages that the documents are labelled with; rows without a label are left out."""
    ship_package(labelled.sparkSession)
    source = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).filter("lang is not null")
    draw = F.xxhash64(F.coalesce("id", F.lit("")), F.lit("calibration"))
    held_out = F.pmod(draw, F.lit(CALIBRATION_SHARE)) == 0
    models = build_models(count_sequences(source.filter(~held_out).select("lang", "text")))
    if models.languages:
        sample = _scored(source.filter(held_out).orderBy(draw, "id").limit(MOST_CALIBRATED), models, {"lang": "string"}).filter("lang_pred is not null").toPandas()
        models.trust = _trust(sample[["one", "lead", "fit"]].to_numpy(), (sample["lang"] == sample["lang_pred"]).to_numpy(dtype=float))
    return models


def identify(docs: DataFrame, models: Models, least_score: float = 0.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the chance that the answer is right.

    An answer with a score below least_score is rejected: lang_pred is 'und', as for
    a text that is null or has no letters, whose score is 0.  Null ids and repeated
    rows are judged like any other.  Without learned languages every text is 'und'.
    Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    if not models.languages:
        return source.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    one, lead, fit = map(float, models.trust)
    score: Column = F.when(F.col("lang_pred").isNull(), 0.0).otherwise(1 / (1 + F.exp(-(F.lit(one) + lead * F.col("lead") + fit * F.col("fit")))))
    scored = _scored(source, models, {"doc_id": "long"}).withColumn("score", score)
    accepted = F.col("lang_pred").isNotNull() & (F.col("score") >= least_score)
    return scored.select("doc_id", F.when(accepted, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), "score")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = lambda column: F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = identify(docs, learn_languages(docs.filter(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
