"""Stratified samples, splits and folds with exact per-class quotas.

Quota rule for ``m`` rows and held-out share ``t``: ``h = ceil(m * t)`` rows are
held out and ``k = m - h`` kept; class ``c`` with ``m_c`` rows keeps
``floor(k * m_c / m)``, and the rows still missing go one each to the classes
with the largest remainders, equal remainders to the lower label.

Which rows of a class are kept is decided by a seeded hash rank:
``md5(seed:purpose:key)`` then the key.  Nothing is sorted for that: counting the
rows by the first digits of their hashes tells where the last kept one stands, and
every row is compared with it.  Only folds need the rank itself; they are dealt from
the much smaller fit part.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.ranking import with_position

SEED = 42
DIGITS = 3  # hexadecimal digits by which hashes are counted at a time
MOST_SORTED = 100_000  # rows of a class near the end of its quota that are compared one by one


def hash_key(key: str, seed: int, purpose: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))


def quota_table(totals: DataFrame, held_out: float, label: str) -> DataFrame:
    """From (label, total) rows, the number of rows each class keeps (``quota``)."""
    everything = Window.partitionBy()
    m = F.sum("total").over(everything)
    h = F.ceil(m.cast("double") * F.lit(float(held_out)))
    k = m - h
    with_share = totals.withColumns({"_k": k, "_m": m}).withColumn(
        "_share", (F.col("_k").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")).cast("double") / F.col("_m")
    )
    with_base = with_share.withColumns(
        {"_base": F.floor("_share"), "_rem": F.col("_share") - F.floor("_share")}
    ).withColumn("_left", F.col("_k") - F.sum("_base").over(everything))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    return with_base.withColumn(
        "quota", (F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0)).cast("long")
    ).select(label, "total", "quota")


def quotas(totals: dict, held_out: float, label: str, spark: SparkSession, label_type: str) -> dict:
    """The rows that each class keeps, from the rows it has."""
    if not totals:
        return {}
    table = spark.createDataFrame(list(totals.items()), f"`{label}` {label_type}, total long")
    return {r[label]: r["quota"] for r in quota_table(table, held_out, label).collect()}


def _last_kept(hashed: DataFrame, counts: dict, quota: dict, label: str, key: str) -> dict:
    """The (hash, key) of the last row that each class keeps, by class; a class that keeps none has no entry.

    counts has the rows of each class by the first digits of their hashes.
    """
    open_, last = {}, {}
    for value, wanted in quota.items():
        if wanted > 0:
            open_[value] = ("", wanted, counts[value])
    while open_:
        inside = {}
        for value, (start, place, ranges) in open_.items():
            for digits, n in sorted(ranges.items()):
                if place <= n:
                    break
                place -= n
            inside[value] = (digits, place, n)
        some = reduce(or_, [F.col(label).eqNullSafe(F.lit(v)) & F.col("_h").startswith(digits) for v, (digits, _, _) in inside.items()])
        found = hashed.filter(some)
        open_ = {}
        if max(n for _, _, n in inside.values()) <= MOST_SORTED:
            rows: dict = {}
            for r in found.collect():
                rows.setdefault(r[label], []).append((r["_h"], r[key]))
            last = {value: sorted(rows[value])[place - 1] for value, (_, place, _) in inside.items()}
        else:
            deeper = _counts_by_digits(found, label, max(len(d) for d, _, _ in inside.values()) + DIGITS)
            open_ = {value: (digits, place, deeper[value]) for value, (digits, place, _) in inside.items()}
    return last


def _counts_by_digits(hashed: DataFrame, label: str, digits: int) -> dict:
    counts: dict = {}
    for value, start, n in hashed.groupBy(label, F.substring("_h", 1, digits).alias("_d")).count().collect():
        counts.setdefault(value, {})[start] = n
    return counts


def stratified_keep(
    df: DataFrame, held_out: float, key: str = "TRANSACTION_ID", label: str = "TX_FRAUD",
    seed: int = SEED, purpose: str = "sample",
) -> DataFrame:
    """Tag each row with ``kept``: whether it is among its class's quota by hash rank.

    Keys must be unique and not null.  The table is read twice to find where the
    quotas end: once to count, once for the few rows near the end.
    """
    hashed = df.select(label, key, hash_key(key, seed, purpose).alias("_h"))
    counts = _counts_by_digits(hashed, label, DIGITS)
    quota = quotas({v: sum(c.values()) for v, c in counts.items()}, held_out, label, df.sparkSession, df.schema[label].dataType.simpleString())
    kept = F.lit(False)
    for value, (digest, last) in _last_kept(hashed, counts, quota, label, key).items():
        before = (F.col("_h") < digest) | ((F.col("_h") == digest) & (F.col(key) <= F.lit(last)))
        kept = kept | (F.col(label).eqNullSafe(F.lit(value)) & before)
    return df.withColumn("_h", hash_key(key, seed, purpose)).withColumn("kept", kept).drop("_h")


def stratified_folds(
    df: DataFrame, k: int, key: str = "TRANSACTION_ID", label: str = "TX_FRAUD", seed: int = SEED,
    size_from: DataFrame | None = None,
) -> DataFrame:
    """Assign ``fold`` in 0..k-1 so fold sizes differ by at most one, overall and per class.

    Classes are laid end to end in label order, each in its hash order, and
    rows are dealt round-robin.  A class with fewer rows than ``k`` fails the
    job with a clear message.
    """

    def class_offsets(totals: DataFrame) -> DataFrame:
        before = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
        return totals.withColumn("_offset", F.coalesce(F.sum("total").over(before), F.lit(0)))

    ranked = with_position(
        df.withColumn("_h", hash_key(key, seed, "fold")),
        ["_h", key],
        group_cols=[label],
        out="_rank",
        total_col="_class_rows",
        group_info=class_offsets,
        size_from=size_from,
    )
    fold = F.when(
        F.col("_class_rows") < k,
        F.raise_error(F.concat(F.lit(f"a class has fewer rows than the {k} folds: label "), F.col(label).cast("string"))),
    ).otherwise(F.pmod(F.col("_offset") + F.col("_rank"), F.lit(k)))
    return ranked.withColumn("fold", fold.cast("int")).drop("_h", "_rank", "_class_rows", "_offset")


def class_weight(fit: DataFrame, label: str = "TX_FRAUD") -> DataFrame:
    """n_neg, n_pos and scale_pos_weight = n_neg / n_pos (null without positives)."""
    counts = fit.agg(
        F.count_if(F.col(label) == 0).alias("n_neg"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
    )
    return counts.withColumn(
        "scale_pos_weight", F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos"))
    )


def class_weight_from_totals(totals: DataFrame, held_out: list[float], label: str = "TX_FRAUD") -> DataFrame:
    """The class weight of what several stratified draws in a row keep, from the rows of each class alone.

    ``totals`` has one row per class (label, total); the quota rule fixes the rest.
    """
    for share in held_out:
        totals = quota_table(totals, share, label).select(label, F.col("quota").alias("total"))
    counts = totals.agg(*[F.coalesce(F.sum(F.when(F.col(label) == v, F.col("total"))), F.lit(0)).alias(n) for v, n in ((0, "n_neg"), (1, "n_pos"))])
    return counts.withColumn("scale_pos_weight", F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")))
