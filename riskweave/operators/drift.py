"""Feature profiles, histograms and the Population Stability Index.

Values are handled in long form -- one row per (feature, value) -- so a
histogram is a map-side bin lookup followed by a ``groupBy`` whose partial
aggregation shrinks each task's output to at most features x bins rows before
the shuffle.  Bin edges are a per-feature array joined by feature name.

PSI over bins ``i`` with actual share ``a_i = count_i / max(n, 1)`` (``n``
counts every actual value, null, NaN and out-of-range included) and expected
share ``e_i = expected_i / sum(expected)`` is::

    psi = sum_i (a_i - e_i) * ln((a_i + 1e-6) / (e_i + 1e-6))

over all bins, empty ones included.  Writing ``f(a, e)`` for one term, the sum
equals ``sum_i f(0, e_i) + sum_{i: count_i > 0} (f(a_i, e_i) - f(0, e_i))``:
a per-feature constant plus a sum over the bins that actually hold values, so
no (group x bin) grid has to be generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.context import written
from riskweave.functions.calendar import FEATURES
from riskweave.operators.ranking import join_on_keys, running_totals

EPS = 1e-6
N_BINS = 10
QUANTILES = [0.1, 0.5, 0.9]

NO_VALUE = -1  # null or NaN: counted in n only
OUT_OF_RANGE = -2  # below the first or above the last edge


def long_values(df: DataFrame, ids: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per input row and feature: ``ids``, ``feature``, ``value`` (double)."""
    return df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(ids), list(features), "feature", "value"
    )


def for_every_feature(table: DataFrame, zeros: Sequence[str] = ("n",), features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature also where the table has none, as when there were no rows to measure."""
    names = table.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return names.join(table, "feature", "left").fillna(0, list(zeros))


def is_present(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def bin_index(value: Column, edges: Column) -> Column:
    """Bin of ``value`` for sorted ``edges``: ``[e_i, e_i+1)``, the last bin closed.

    Returns ``NO_VALUE`` for null or NaN and ``OUT_OF_RANGE`` outside the edges.
    """
    n_bins = F.size(edges) - 1
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    idx = F.least(F.size(F.filter(edges, lambda e: e <= value)), n_bins) - 1
    return (
        F.when(~is_present(value), F.lit(NO_VALUE))
        .when(inside, idx)
        .otherwise(F.lit(OUT_OF_RANGE))
        .cast("int")
    )


def equal_width_edges(lo: Column, hi: Column, n_bins: int = N_BINS) -> Column:
    """``n_bins + 1`` edges from lo to hi; a constant column is widened by 0.5 each way."""
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    width = (hi2 - lo2) / F.lit(float(n_bins))
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_bins)),
        lambda i: F.when(i == n_bins, hi2).otherwise(lo2 + i.cast("double") * width),
    )


def profile(values: DataFrame, group_cols: Sequence[str] = (), approx_accuracy: int | None = None) -> DataFrame:
    """n, mean, sample deviation, min and max per (group, feature), nulls and NaN skipped.

    With ``approx_accuracy`` set, ``quantiles`` holds approximate ones from a bounded
    sketch whose rank error is at most ``n / approx_accuracy``.  For exact ones see
    :func:`exact_quantiles`.
    """
    v = F.when(is_present(F.col("value")), F.col("value"))
    sketched = [F.percentile_approx(v, QUANTILES, approx_accuracy).alias("quantiles")] if approx_accuracy else []
    return (
        values.groupBy(*group_cols, "feature")
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            *sketched,
        )
    )


def value_counts(values: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """How often each value occurs per (group, feature), nulls and NaN left out; written once for all that reads it."""
    present = values.filter(is_present(F.col("value")))
    return written(present.groupBy(*group_cols, "feature", "value").agg(F.count(F.lit(1)).alias("count")), "value-counts")


def profile_of_counts(counted: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample deviation, min and max per (group, feature) of counted values."""
    keys = [*group_cols, "feature"]
    means = counted.groupBy(*keys).agg(
        F.sum("count").alias("n"), (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    apart = F.col("value") - F.col("mean")
    spread = join_on_keys(counted, means.select(*keys, "mean"), keys, broadcast=True).groupBy(*keys).agg(F.sum(apart * apart * F.col("count")).alias("_spread"))
    deviation = F.when(F.col("n") > 1, F.sqrt(F.col("_spread") / (F.col("n") - 1)))
    return means.join(spread, keys).select(*keys, "n", "mean", deviation.alias("std"), "min", "max")


def exact_quantiles(values: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``quantiles`` (p10, p50, p90) per (group, feature), interpolated linearly at ``q * (n - 1)``.

    Nulls and NaN are skipped; a group without values has no row.  Equal values are
    counted first, and running counts over the distinct values tell which one stands
    at a position, so no task holds all values of a feature.  Groups should be few,
    as their totals are broadcast.
    """
    return quantiles_of_counts(value_counts(values, group_cols), group_cols)


def quantiles_of_counts(counted: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The quantiles of :func:`exact_quantiles` from values that are counted already."""
    keys = [*group_cols, "feature"]
    totals = counted.groupBy(*keys).agg(F.sum("count").alias("total"))
    ranked = join_on_keys(running_totals(counted, ["value"], ["count"], keys), totals, keys, broadcast=True)

    def value_at(position: Column) -> Column:
        here = (F.col("cum_count") - F.col("count") <= position) & (position < F.col("cum_count"))
        return F.max(F.when(here, F.col("value")))

    def quantile(q: float) -> Column:
        place = F.lit(q) * (F.col("total") - 1)
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        return F.when(low == high, low).otherwise(low + (high - low) * F.max(place - F.floor(place)))

    return ranked.groupBy(*keys).agg(F.array(*[quantile(q) for q in QUANTILES]).alias("quantiles"))


def histogram(
    values: DataFrame, edges: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Counts per (group, feature, bin) of ``values`` in each feature's ``bins`` edges.

    ``edges`` has one row per feature (feature, bins); it is small by nature
    (one row per model feature) and broadcast.  Only bins that hold a value
    appear, plus the ``NO_VALUE`` and ``OUT_OF_RANGE`` pseudo-bins.  With
    ``weight``, each row counts that many times.
    """
    joined = values.join(F.broadcast(edges.select("feature", "bins")), "feature")
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        joined.withColumn("bin", bin_index(F.col("value"), F.col("bins")))
        .groupBy(*group_cols, "feature", "bin")
        .agg(amount.cast("long").alias("count"))
    )


def full_bins(edges: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Every (feature, bin) of the edges with lo, hi and the count (0 when empty)."""
    grid = edges.select(
        "feature",
        F.posexplode(F.slice(F.col("bins"), 1, F.size("bins") - 1)).alias("bin", "lo"),
        "bins",
    ).select("feature", F.col("bin").cast("int"), "lo", F.element_at("bins", F.col("bin") + 2).alias("hi"))
    if counts is None:
        return grid
    real = counts.filter(F.col("bin") >= 0).select("feature", "bin", "count")
    return grid.join(real, ["feature", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))


def expected_shares(baseline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From (feature, counts): per-bin expected shares and the per-feature empty-window constant."""
    per_bin = baseline.select(
        "feature",
        F.posexplode("counts").alias("bin", "expected"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("total"),
    ).select("feature", F.col("bin").cast("int"), (F.col("expected") / F.col("total")).alias("e"))
    const = per_bin.groupBy("feature").agg(F.sum(psi_term(F.lit(0.0), F.col("e"))).alias("psi_empty"))
    return per_bin, const


def psi_term(a: Column, e: Column) -> Column:
    return (a - e) * F.ln((a + F.lit(EPS)) / (e + F.lit(EPS)))


def psi_from_counts(
    counts: DataFrame,
    baseline: DataFrame,
    group_cols: Sequence[str] = (),
    n: Column | None = None,
) -> DataFrame:
    """PSI per (group, feature) from actual bin counts against a baseline.

    ``counts`` carries (group, feature, bin, count) including the pseudo-bins;
    ``n`` defaults to the sum of counts per (group, feature), i.e. every actual
    value.  ``baseline`` holds (feature, counts) with the expected counts.
    Output: group, feature, psi, n, n_out_of_range.  Without group columns there is
    one row per baseline feature, also when ``counts`` is empty.
    """
    group_cols = list(group_cols)
    per_bin, const = expected_shares(baseline)
    w = Window.partitionBy(*group_cols, "feature")
    with_n = counts.withColumn("n", F.sum("count").over(w) if n is None else n)
    terms = with_n.join(F.broadcast(per_bin), ["feature", "bin"], "left").withColumn(
        "a", F.col("count") / F.greatest(F.col("n"), F.lit(1))
    )
    correction = F.when(F.col("bin") >= 0, psi_term(F.col("a"), F.col("e")) - psi_term(F.lit(0.0), F.col("e")))
    agg = terms.groupBy(*group_cols, "feature").agg(
        F.coalesce(F.sum(correction), F.lit(0.0)).alias("psi_delta"),
        F.max("n").cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("bin") == OUT_OF_RANGE, F.col("count"))), F.lit(0)).cast("long").alias("n_out_of_range"),
    )
    if group_cols:
        found = agg.join(F.broadcast(const), "feature")
    else:  # a feature without any value still has a PSI
        found = const.join(agg, "feature", "left").fillna(0, ["psi_delta", "n", "n_out_of_range"])
    return found.select(*group_cols, "feature", (F.col("psi_empty") + F.col("psi_delta")).alias("psi"), "n", "n_out_of_range")


def train_baseline(train_values: DataFrame, n_bins: int = N_BINS, counted: bool = False) -> DataFrame:
    """Profile and ten equal-width bins with counts for each feature of the train split.

    Two passes over the long-form values: one aggregate for the profile and the
    min / max, then one binning pass against the resulting (feature-sized)
    edge table.  ``counted`` values carry how often each occurs.
    """
    prof = (profile_of_counts if counted else profile)(train_values).withColumn("bins", equal_width_edges(F.col("min"), F.col("max"), n_bins))
    prof = prof.withColumn("bins", F.when(F.col("n") > 0, F.col("bins")))
    counts = histogram(train_values, prof.filter(F.col("bins").isNotNull()), weight="count" if counted else None)
    per_bin = full_bins(prof.filter(F.col("bins").isNotNull()), counts)
    arrays = per_bin.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct("bin", "count"))).alias("_bc")
    ).select("feature", F.transform("_bc", lambda s: s["count"]).alias("counts"))
    return prof.join(arrays, "feature", "left").select(
        "feature", "n", "mean", "std", "bins", "counts"
    )
