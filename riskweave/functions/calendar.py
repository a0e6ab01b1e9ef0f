"""Calendar features derived from a transaction's time, and the model's feature order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Model input order: amount, elapsed seconds, then five calendar fields.
FEATURES = [
    "TX_AMOUNT",
    "TX_TIME_SECONDS",
    "TX_HOUR",
    "TX_DAY",
    "TX_DAYOFWEEK",
    "TX_MONTH",
    "TX_IS_WEEKEND",
]

CALENDAR_FEATURES = FEATURES[2:]


def calendar_columns(ts: str | Column = "TX_DATETIME") -> dict[str, Column]:
    """Hour, day of month, weekday (Monday 0), month and weekend flag.

    The time is a ``timestamp_ntz``; these functions read its wall-clock fields
    directly, so no session time zone can shift them.  ``weekday`` counts from
    Monday = 0, unlike ``dayofweek``.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    dow = F.weekday(t)
    return {
        "TX_HOUR": F.hour(t).cast("int"),
        "TX_DAY": F.dayofmonth(t).cast("int"),
        "TX_DAYOFWEEK": dow.cast("int"),
        "TX_MONTH": F.month(t).cast("int"),
        "TX_IS_WEEKEND": F.when(t.isNull(), F.lit(None)).otherwise(dow.isin(5, 6).cast("int")),
    }


def with_calendar(df: DataFrame, ts: str = "TX_DATETIME") -> DataFrame:
    return df.withColumns(calendar_columns(ts))


def usable_value(c: str | Column) -> Column:
    """True when a feature value is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def all_features_usable(features: list[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & usable_value(f)
    return cond


def whole_hour(t: Column) -> Column:
    """The clock hour in which a time without zone lies, whatever the session's zone is."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
