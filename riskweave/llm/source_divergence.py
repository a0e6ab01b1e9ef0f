"""How far the sources of a language lie apart, and which terms set each one apart.

Every source gives each term of its language a smoothed share.  Two sources are
compared over all terms; a source and its language term by term, where only the
ten terms that stand out most are reported.

A term that is more frequent in the source, rarer in the language and earlier in
the alphabet than another always ranks before it.  So a partition needs to pass on
only its skyband: the terms with fewer than ten such betters.  Skybands merge into
the skyband of all, which is small enough to be ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.context import broadcast_if_small, ship_package, written

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: What the shares of a source add up to.
WHOLE = 1_000_000_000

#: ASCII letters in lower case and every byte beyond ASCII stay; anything else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a long text that are cut into terms at once.
PIECE_BYTES = 1 << 20
#: Counted terms that a task holds before it passes them on.
MOST_HELD = 500_000
#: Cells of the (source, term) table that one task compares.
MOST_CELLS = 2_000_000

COUNTS_SCHEMA = "lang string, source string, term string, count long, docs long"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    text = text.translate(TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in held.items():
            columns = [[lang] * len(counts), [source] * len(counts)]
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            numbers = [pa.array(list(counts.values()), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), terms, *numbers], ["lang", "source", "term", "count", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.large_binary())):
            counts, docs = held[lang, source]
            seen: set[bytes] = set()
            for terms in _terms(text.as_py()):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(counts) for counts, _ in held.values()) > MOST_HELD:
            yield from passed_on()
    yield from passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * terms)), exact for any counts."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows with fewer than k others that have no lower count, no higher lang_count and an earlier term."""
    rows = rows.sort_values(["count", "lang_count", "term"], ascending=[False, True, True], kind="stable")
    rows = rows[rows.groupby(["count", "lang_count"], sort=False).cumcount().to_numpy() < k]
    common, names = rows["lang_count"].to_numpy(), rows["term"].rank(method="first").to_numpy()
    stays = np.zeros(len(rows), dtype=np.int64)
    n = 0
    for row in range(len(rows)):  # in this order, all that can be better than a row come before it
        kept = stays[:n]
        if n < k or np.count_nonzero((common[kept] <= common[row]) & (names[kept] < names[row])) < k:
            stays[n] = row
            n += 1
    return rows.iloc[stays[:n]]


def _skybands(k: int):
    """A task's skyband of each source, whatever the number and order of its rows."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands: dict[tuple, pd.DataFrame] = {}
        for batch in batches:
            for key, rows in batch.groupby(["lang", "source"], sort=False):
                bands[key] = skyband(pd.concat([bands[key], rows]) if key in bands else rows, k)
        yield from bands.values()

    return reduce


def _compare_sources(key: tuple, rows: pa.Table) -> pa.Table:
    """Summed distances of all pairs of sources over one block of terms.

    A row without a term tells a source's share of the terms that it does not have.
    """
    table = rows.to_pandas()
    absent = table[table["term"].isna()].sort_values("source")
    present = table[table["term"].notna()]
    terms, at = np.unique(present["term"].to_numpy(dtype=object), return_inverse=True)
    names = absent["source"].to_numpy(dtype=object)
    shares = np.repeat(absent["share"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[pd.Index(names).get_indexer(present["source"]), at] = present["share"]
    first, second, values = [], [], []
    for i in range(len(names) - 1):
        p, q = shares[i], shares[i + 1 :]
        values.append(((p - q) ** 2 // (p + q)).sum(axis=1))
        first += [names[i]] * len(q)
        second += names[i + 1 :].tolist()
    total = np.concatenate([np.empty(0, np.int64), *values])
    return pa.table({"lang": pa.array([key[0].as_py()] * len(first), pa.string()), "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()), "value": pa.array(total, pa.int64())})


def source_divergence(docs: DataFrame, top: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part 'pair' compares the source with each other source of the language: value is
    the sum over all kept terms of floor((p - q)^2 / (p + q)), where p and q are the
    two shares.  Part 'term' lists the `top` terms whose share in the source is most
    above their share in the language.  Ranks start at 1 with the greatest value;
    equal values go by the item's UTF-8 bytes.

    A null text, lang or source counts as an empty one.  A source without kept terms
    is compared like any other; a language without kept terms has distances of 0.
    Repeated rows are documents of their own.  An empty table gives an empty result.
    Other columns are not read.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    counted = source.mapInArrow(_count_terms, COUNTS_SCHEMA).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = written(
        counted.select(
            "lang", "term", "source", "count", F.sum("count").over(same_term).alias("lang_count"),
            F.sum("docs").over(same_term).alias("lang_docs"), (F.min("source").over(same_term) == F.col("source")).alias("first"),
        ).filter(F.col("lang_docs") >= least_documents).drop("lang_docs"),
        "source-terms",
    )
    of_lang = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("first").alias("terms"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = source.select("lang", "source").distinct()
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / MOST_CELLS)).cast("long")
    groups = written(
        groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0, ["total", "lang_total", "terms"]).withColumn("blocks", blocks),
        "source-totals",
    )
    shares = kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumns(
        {"share": _share(F.col("count"), F.col("total"), F.col("terms")), "lang_share": _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))}
    )

    fields = "lang string, source string, term string, count long, lang_count long, share long, lang_share long"
    above = shares.filter("share > lang_share").select(*[f.split()[0] for f in fields.split(", ")])
    bands = above.mapInPandas(_skybands(top), fields).repartition("lang", "source").mapInPandas(_skybands(top), fields)
    terms = bands.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("share"), F.col("lang_share")).alias("value"))

    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share")
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("share"),
    )
    compared = cells.union(absent).groupBy("lang", "block").applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    both_ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("p")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", both_ways, "value")
    pairs = pairs.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.union(terms).withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source of the documents lies from the others of its language, and by which terms."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_count FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, count(*)::HUGEINT AS v, sum(lang_count)::HUGEINT AS n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS c FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
totals AS (SELECT lang, source, sum(c)::HUGEINT AS n FROM counts GROUP BY lang, source),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c,
         1 + (1000000000::HUGEINT * (coalesce(c.c, 0) + 2)) // (coalesce(t.n, 0) + 2 * s.v) AS p,
         1 + (1000000000::HUGEINT * (k.lang_count + 2)) // (s.n + 2 * s.v) AS q
  FROM groups g JOIN kept k ON k.lang = g.lang JOIN sizes s ON s.lang = g.lang
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
  LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE c > 0 AND p > q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
