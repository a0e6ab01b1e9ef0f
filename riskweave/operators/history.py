"""What was known about a customer or terminal before a moment, without adding rows up again.

The total of any span is the difference of two running totals, so every event is
added once, however many later ones look back at it.  The events of a key are brought
together for that.  Only a key with very many events is cut into days: its running
total is then that of the days before plus that of the day so far, and no task holds
more than one key's day, which has at most 86,400 distinct seconds, or one row for each
day of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
MOST_OF_KEY = 1_000_000  # events of a key that one task takes


def with_totals_before(rows: DataFrame, events: DataFrame, key: str, at: str, measures: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """Add the running totals of ``measures`` over the events of its key to every row.

    ``at`` counts microseconds.  For each lag (microseconds too) the column
    ``before_<lag>`` holds a struct of the sums over the key's events strictly earlier
    than ``at - lag``; it is null in rows without a key.  ``events`` is a table that can be
    read again cheaply, and ``rows`` are the same events, maybe with more columns.
    """
    counts = events.filter(F.col(key).isNotNull()).groupBy(key).count()
    busy = [r[key] for r in counts.filter(F.col("count") > MOST_OF_KEY).collect()]  # at most one for every MOST_OF_KEY events
    has_key, is_busy = F.col(key).isNotNull(), F.coalesce(F.col(key).isin(busy), F.lit(False)) if busy else F.lit(False)
    # Rows without a key are no group, so they are spread by their time.
    earlier = Window.partitionBy(key, F.when(~has_key, F.col(at))).orderBy(at)
    totals = {}
    for lag in lags:
        frame = earlier.rangeBetween(Window.unboundedPreceding, -lag - 1)
        totals[f"before_{lag}"] = F.when(has_key, F.struct(*[F.coalesce(F.sum(m).over(frame), F.lit(0)).alias(m) for m in measures]))
    found = rows.filter(~is_busy).withColumns(totals)
    if busy:
        by_day = _totals_by_day(events.filter(is_busy), key, at, measures, lags)
        found = found.unionByName(rows.filter(is_busy).join(by_day, [key, at]))
    return found


def _totals_by_day(events: DataFrame, key: str, at: str, measures: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """The same totals for every key and moment that occurs in ``events``, from days of a key."""
    moments = events.groupBy(key, at).agg(*[F.sum(m).alias(m) for m in measures])
    # Each moment is looked up once per lag; only the look at lag 0 carries what happened then.
    looks = moments.withColumn("_lag", F.explode(F.array(*[F.lit(lag).cast("long") for lag in sorted({0, *lags})])))
    looks = looks.withColumns(
        {"_point": F.col(at) - F.col("_lag"), **{m: F.when(F.col("_lag") == 0, F.col(m)) for m in measures}}
    ).withColumn("_day", F.floor(F.col("_point") / F.lit(DAY)))

    earlier_today = Window.partitionBy(key, "_day").orderBy("_point").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = looks.groupBy(key, "_day").agg(*[F.sum(m).alias(m) for m in measures])
    days = days.select(key, "_day", *[F.sum(m).over(earlier_days).alias(f"_days_{m}") for m in measures])
    today = looks.select(key, at, "_lag", "_day", *[F.sum(m).over(earlier_today).alias(f"_today_{m}") for m in measures])

    nothing = F.lit(0)
    total = F.struct(*[(F.coalesce(f"_days_{m}", nothing) + F.coalesce(f"_today_{m}", nothing)).alias(m) for m in measures])
    return today.join(days, [key, "_day"]).groupBy(key, at).agg(
        *[F.max(F.when(F.col("_lag") == lag, total)).alias(f"before_{lag}") for lag in lags]
    )


def between(measure: str, oldest: int, newest: int) -> Column:
    """Total of a measure from ``oldest`` (included) to ``newest`` (excluded) microseconds before a moment."""
    return F.col(f"before_{newest}.{measure}") - F.col(f"before_{oldest}.{measure}")
