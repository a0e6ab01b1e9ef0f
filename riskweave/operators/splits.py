"""Cleaning, time order and the train / drift / CI splits of the transaction table."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.calendar import FEATURES, all_features_usable, with_calendar
from riskweave.operators.ranking import with_position
from riskweave.sources.tables import TRANSACTION_COLUMNS

TIME_ORDER = ["TX_DATETIME", "TRANSACTION_ID"]
DRIFT_RATIO = 0.2
CI_FRACTION = 0.1

RANGES = 4096  # ranges that one pass counts when it looks for a position
MOST_SORTED = 100_000  # rows that are sorted at once to find it


def _usable_condition():
    return F.col("TX_DATETIME").isNotNull() & F.col("TX_FRAUD").isNotNull()


def usable_transactions(tx: DataFrame) -> DataFrame:
    """Rows with a time and a label; rows with the same transaction id are copies and count once.

    The filter is pushed into the scan; the de-duplication aggregates map-side
    first, so a large group of copies collapses before it is shuffled, and only
    the columns that are used later are read.
    """
    return tx.filter(_usable_condition()).dropDuplicates(["TRANSACTION_ID"])


def quarantine(tx: DataFrame) -> DataFrame:
    """Every distinct row with ``accepted`` and its reason codes, in a fixed order.

    Codes: ``null_time`` (no TX_DATETIME), ``null_label`` (no TX_FRAUD) and
    ``bad_label`` (a label other than 0 or 1).  Odd amounts, missing seconds or
    missing customer and terminal ids do not reject a row.
    """
    reasons = F.array_compact(
        F.array(
            F.when(F.col("TX_DATETIME").isNull(), F.lit("null_time")),
            F.when(F.col("TX_FRAUD").isNull(), F.lit("null_label")),
            F.when(F.col("TX_FRAUD").isNotNull() & ~F.col("TX_FRAUD").isin(0, 1), F.lit("bad_label")),
        )
    )
    return (
        tx.dropDuplicates(["TRANSACTION_ID"])
        .withColumn("errors", reasons)
        .withColumn("accepted", F.size("errors") == 0)
    )


def chronological_order(tx: DataFrame) -> DataFrame:
    """Usable rows numbered from 0 by (TX_DATETIME, TRANSACTION_ID), with ``n_usable``."""
    return with_position(usable_transactions(tx), TIME_ORDER, out="pos", total_col="n_usable", size_from=tx)


def clock(moment: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone is."""
    whole = F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(moment) * 3600 + F.minute(moment) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("long")


def _key_at(keys: DataFrame, position: int) -> Row:
    """The (TX_DATETIME, TRANSACTION_ID) at a position of the time order, counted from 0.

    Rows are counted in equal ranges of the clock, then of the id, and only the
    range that holds the position is looked at again, until it is short enough to sort.
    """
    n = keys.count()
    for value in (clock(F.col("TX_DATETIME")), F.col("TRANSACTION_ID")):
        while n > MOST_SORTED:
            low, high = keys.agg(F.min(value), F.max(value)).first()
            if low == high:
                break
            width = (high - low) // RANGES + 1
            place = F.call_function("div", value - F.lit(low), F.lit(width))
            for found, n in sorted(tuple(r) for r in keys.groupBy(place.alias("place")).count().collect()):
                if position < n:
                    break
                position -= n
            keys = keys.filter((value >= F.lit(low + found * width)) & (value < F.lit(low + (found + 1) * width)))
    return keys.orderBy(*TIME_ORDER).offset(position).limit(1).first()


def _before(key: Row | None) -> Column:
    """Whether a row comes before a key in time order; every row does when there is none."""
    if key is None:
        return F.lit(True)
    moment, number = F.lit(str(key["TX_DATETIME"])).cast("timestamp_ntz"), F.lit(key["TRANSACTION_ID"])
    return (F.col("TX_DATETIME") < moment) | ((F.col("TX_DATETIME") == moment) & (F.col("TRANSACTION_ID") < number))


def split_by_time(tx: DataFrame, drift_ratio: float = DRIFT_RATIO, ci_fraction: float = CI_FRACTION) -> DataFrame:
    """Usable rows with ``split`` ('train' or 'drift') and ``in_ci``, as :func:`assign_splits` gives them.

    No row is numbered: the keys of the first drift row and of the first row after
    the CI subset are found by counting, and every row is compared with them.
    """
    hours = F.floor(clock(F.col("TX_DATETIME")) / F.lit(3_600_000_000))
    keys = tx.filter(_usable_condition()).select(*TIME_ORDER).distinct()
    # One row per hour of the history: its length is bounded by the calendar, not by the number of transactions.
    counts = sorted(tuple(r) for r in keys.groupBy(hours.alias("hour")).count().collect())
    n = sum(count for _, count in counts)
    n_train = n - math.floor(n * float(drift_ratio))

    cuts = [n_train, math.floor(n_train * float(ci_fraction))]
    found: list[Row | None] = []
    hour_of = [_range_of(counts, position) for position in cuts]
    wanted = {h[0]: h[2] for h in hour_of if h}
    in_hour = {hour: _in_hour(hour) for hour in wanted}
    if wanted and sum(wanted.values()) <= MOST_SORTED:  # both cuts from one look at the rows near them
        near = keys.filter(reduce(or_, in_hour.values())).withColumn("_hour", hours).collect()
        rows = {hour: sorted((r for r in near if r["_hour"] == hour), key=lambda r: (r["TX_DATETIME"], r["TRANSACTION_ID"])) for hour in wanted}
        found = [rows[h[0]][h[1]] if h else None for h in hour_of]
    else:
        found = [_key_at(keys.filter(in_hour[h[0]]), h[1]) if h else None for h in hour_of]

    return usable_transactions(tx).withColumns(
        {"split": F.when(_before(found[0]), F.lit("train")).otherwise(F.lit("drift")), "in_ci": _before(found[1])}
    )


def _range_of(counts: list[tuple[int, int]], position: int) -> tuple[int, int, int] | None:
    """The hour that holds a position, the place within it, and its rows; None beyond the last row."""
    for hour, count in counts:
        if position < count:
            return hour, position, count
        position -= count
    return None


def _in_hour(hour: int) -> Column:
    start = dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)
    first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, start + dt.timedelta(hours=1)))
    return (F.col("TX_DATETIME") >= first) & (F.col("TX_DATETIME") < last)


def assign_splits(ordered: DataFrame, drift_ratio: float = DRIFT_RATIO, ci_fraction: float = CI_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'drift') and ``in_ci`` from the row position.

    ``n_drift = floor(n * ratio)`` and ``n_ci = floor(n_train * fraction)`` are
    multiplied as doubles; the cut is by count, so equal times may straddle it.
    """
    n = F.col("n_usable")
    n_drift = F.floor(n.cast("double") * F.lit(float(drift_ratio)))
    n_train = n - n_drift
    n_ci = F.floor(n_train.cast("double") * F.lit(float(ci_fraction)))
    return ordered.withColumns(
        {
            "split": F.when(F.col("pos") < n_train, F.lit("train")).otherwise(F.lit("drift")),
            "in_ci": F.col("pos") < n_ci,
        }
    )


def split_datasets(split: DataFrame) -> DataFrame:
    """One row per row and dataset it lands in: train, drift, and ci (a subset of train)."""
    names = F.when(F.col("in_ci"), F.array("split", F.lit("ci"))).otherwise(F.array("split"))
    return split.withColumn("split", F.explode(names)).drop("in_ci")


def split_counts(split: DataFrame) -> DataFrame:
    """Rows and fraud rows of the train, drift and CI datasets; always three rows."""
    fraud = F.col("TX_FRAUD") == 1
    train = F.col("split") == "train"
    drift = F.col("split") == "drift"
    totals = split.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(train & fraud).alias("train_fraud"),
        F.count_if(drift).alias("drift_rows"),
        F.count_if(drift & fraud).alias("drift_fraud"),
        F.count_if(F.col("in_ci")).alias("ci_rows"),
        F.count_if(F.col("in_ci") & fraud).alias("ci_fraud"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train_rows").alias("n_rows"), F.col("train_fraud").alias("n_fraud")),
                F.struct(F.lit("drift").alias("split"), F.col("drift_rows").alias("n_rows"), F.col("drift_fraud").alias("n_fraud")),
                F.struct(F.lit("ci").alias("split"), F.col("ci_rows").alias("n_rows"), F.col("ci_fraud").alias("n_fraud")),
            )
        )
    )


def feature_rows(split: DataFrame) -> DataFrame:
    """Transaction key, split flags, the seven model features and the label."""
    keep = ["TRANSACTION_ID", "TX_DATETIME", "pos", "split", "in_ci", "TX_FRAUD"]
    present = [c for c in keep if c in split.columns]
    return with_calendar(split).select(*present, *FEATURES)


def training_rows(features: DataFrame) -> DataFrame:
    """Train-split rows whose seven features are all present and not NaN."""
    return features.filter((F.col("split") == "train") & all_features_usable())


def drift_rows(features: DataFrame) -> DataFrame:
    """Drift-split rows whose seven features are all present and not NaN."""
    return features.filter((F.col("split") == "drift") & all_features_usable())


def source_columns(df: DataFrame) -> list[str]:
    return [c for c in TRANSACTION_COLUMNS if c in df.columns]
