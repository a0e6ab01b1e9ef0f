"""Jobs that measure feature drift of later transactions against training bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.drift import (
    for_every_feature,
    bin_index,
    histogram,
    long_values,
    psi_from_counts,
    psi_term,
    train_baseline,
)
from riskweave.functions.calendar import FEATURES
from riskweave.operators.ranking import with_position
from riskweave.operators.splits import TIME_ORDER, feature_rows
from riskweave.plans.preparation import SPLIT_FEATURES_CTE, split_transactions
from riskweave.plans.profiling import TRAIN_BINS_CTE, stored_baseline

ROLLING_SIZE = 20
ROLLING_STEP = 10


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(split_transactions(spark, data_dir))


def checked_baseline(spark: SparkSession, data_dir: str, baseline_id: int) -> DataFrame:
    """A stored baseline with bins and counts for every feature; fails clearly otherwise.

    Only the baseline's own rows (one per feature) reach the driver for the check.
    """
    base = stored_baseline(spark, data_dir, baseline_id)
    rows = base.select("feature", "bins", "counts").collect()
    if not rows:
        raise ValueError(f"baseline {baseline_id} not found")
    missing = sorted(r["feature"] for r in rows if r["bins"] is None or r["counts"] is None)
    if missing:
        raise ValueError(f"baseline {baseline_id} has no bins or counts for: {', '.join(missing)}")
    return base.select("feature", "bins", "counts")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each feature on the drift split against a ten-bin histogram of the train split."""
    feats = _split_features(spark, data_dir)
    baseline = train_baseline(long_values(feats.filter(F.col("split") == "train"), []))
    drift_counts = histogram(long_values(feats.filter(F.col("split") == "drift"), []), baseline)
    return for_every_feature(psi_from_counts(drift_counts, baseline), ["n", "n_out_of_range"])


def psi_stored_baseline(spark: SparkSession, data_dir: str, baseline_id: int = 43) -> DataFrame:
    """PSI of each feature on the drift split against a stored baseline's bins and counts."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    feats = _split_features(spark, data_dir).filter(F.col("split") == "drift")
    counts = histogram(long_values(feats, []), baseline)
    return psi_from_counts(counts, baseline)


def daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per calendar day of the drift split and feature, against the train histogram."""
    feats = _split_features(spark, data_dir)
    baseline = train_baseline(long_values(feats.filter(F.col("split") == "train"), []))
    drift = feats.filter(F.col("split") == "drift").withColumn("day", F.to_date("TX_DATETIME"))
    counts = histogram(long_values(drift, ["day"]), baseline, ["day"])
    return psi_from_counts(counts, baseline, ["day"]).select("day", "feature", "psi", "n", "n_out_of_range")


def rolling_from_records(
    records: DataFrame,
    baseline: DataFrame,
    first: str,
    n_records: str,
    copies: str | None = None,
    group_cols: list[str] | None = None,
    size: int = ROLLING_SIZE,
    step: int = ROLLING_STEP,
    min_values: int = 3,
) -> DataFrame:
    """PSI over the trailing ``size`` records at every ``step``-th record.

    ``records`` holds the seven features, the number (from 1, within its group)
    of the record's first copy, optionally the number of identical ``copies``
    occupying consecutive numbers, and the group's record count.  Each block of
    ``step`` records is counted once; a window is the sum of the ``size / step``
    blocks that end at its checkpoint.  So no record is copied into windows, and
    what is shuffled is one row of bin counts per block.
    """
    if size % step:
        raise ValueError("size must be a multiple of step")
    group_cols = list(group_cols or [])
    bins = {r["feature"]: r for r in baseline.select("feature", "bins", "counts").collect() if r["bins"]}
    m = F.col(copies) if copies else F.lit(1)
    last = F.col(first) + m - 1
    block_of = lambda number: F.floor((number - 1) / F.lit(step)).cast("long")
    blocks = F.explode(F.sequence(block_of(F.col(first)), block_of(last))) if copies else block_of(F.col(first))
    places = [bin_index(F.col(f).cast("double"), F.array(*map(F.lit, r["bins"]))).alias(f"_bin_{f}") for f, r in bins.items()]
    placed = records.select(*group_cols, n_records, blocks.alias("_block"), F.col(first).alias("_first"), last.alias("_last"), *places)
    begin = F.col("_block") * step
    inside = F.least(begin + step, F.col("_last")) - F.greatest(begin + 1, F.col("_first")) + 1
    cells = {f"_n_{f}_{i}": (F.col(f"_bin_{f}") == i) for f, r in bins.items() for i in range(len(r["counts"]))}
    counted = placed.withColumn("_inside", inside).groupBy(*group_cols, "_block").agg(
        F.max(n_records).alias("_total"), F.sum("_inside").alias("n"), *[F.sum(F.when(c, F.col("_inside")).otherwise(0)).alias(n) for n, c in cells.items()]
    )
    windows = counted.withColumn("_end", F.explode(F.sequence(F.col("_block") + 1, F.col("_block") + size // step)))
    windows = windows.withColumn("checkpoint", F.col("_end") * step).filter(F.col("checkpoint") <= F.col("_total"))
    summed = windows.groupBy(*group_cols, "checkpoint").agg(*[F.sum(c).alias(c) for c in ("n", *cells)])
    rows = []
    for f, r in bins.items():
        total = sum(r["counts"])
        psi = sum((psi_term(F.col(f"_n_{f}_{i}") / F.col("n"), F.lit(count / total)) for i, count in enumerate(r["counts"])), F.lit(0.0))
        rows.append(F.struct(F.lit(f).alias("feature"), F.when(F.col("n") >= min_values, psi).alias("psi"), F.col("n").cast("int").alias("n")))
    return summed.select(*group_cols, F.col("checkpoint").cast("long"), F.inline(F.array(*rows)))


def rolling_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the drift split in time order: PSI over the last 20 records at every 10th."""
    feats = _split_features(spark, data_dir)
    baseline = train_baseline(long_values(feats.filter(F.col("split") == "train"), []))
    drift = feats.filter(F.col("split") == "drift").select(*TIME_ORDER, *FEATURES)
    records = with_position(drift, TIME_ORDER, out="record_no", start=1, total_col="n_records")
    return rolling_from_records(records, baseline, "record_no", "n_records")


def _psi_sql(actual: str, group: str) -> str:
    """PSI of ``actual`` (rows of feature, value and the group columns) against train bins."""
    g = f"{group}, " if group else ""
    join_g = f"a.{group} = nn.{group} AND " if group else ""
    return f"""
actual AS ({actual}),
nn AS (
  SELECT {g}feature, count(*) AS n,
         count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND NOT EXISTS (
           SELECT 1 FROM edges e WHERE e.feature = actual.feature AND actual.value >= e.lo AND actual.value <= e.hi)) AS n_out_of_range
  FROM actual GROUP BY {g}feature
),
tot AS (SELECT feature, sum(cnt) AS total FROM train_counts GROUP BY feature),
cells AS (
  SELECT {"nn." + group + ", " if group else ""}nn.feature, nn.n, nn.n_out_of_range, c.bin, c.cnt::DOUBLE / t.total AS e,
    (SELECT count(*) FROM actual a WHERE {join_g}a.feature = nn.feature AND a.value >= c.blo
       AND (a.value < c.bhi OR (c.bin = 9 AND a.value = c.bhi)))::DOUBLE / greatest(nn.n, 1) AS a
  FROM nn JOIN train_counts c ON c.feature = nn.feature JOIN tot t ON t.feature = nn.feature
)
SELECT {g}feature, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi, any_value(n) AS n,
       any_value(n_out_of_range) AS n_out_of_range
FROM cells GROUP BY {g}feature
"""


DRIFT_REPORT_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + TRAIN_BINS_CTE + "," + _psi_sql(
    "SELECT feature, value FROM long WHERE split = 'drift'", ""
)

DAILY_PSI_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + TRAIN_BINS_CTE + "," + _psi_sql(
    "SELECT l.feature, l.value, f.TX_DATETIME::DATE AS day FROM long l "
    "JOIN feats f ON f.TRANSACTION_ID = l.TRANSACTION_ID WHERE l.split = 'drift'",
    "day",
)


def stored_psi_sql(actual: str, keys: list[str], baseline_id: int) -> str:
    """PSI per (keys, feature) of ``actual`` (keys, feature, value rows) against a stored baseline."""
    k = "".join(f"{c}, " for c in keys)
    ak = "".join(f"a.{c}, " for c in keys)
    gk = "".join(f"g.{c}, " for c in keys)
    on = "".join(f"a.{c} IS NOT DISTINCT FROM g.{c} AND " for c in keys)
    return f"""
actual AS ({actual}),
base AS (SELECT DISTINCT feature, bins, counts FROM feature_baselines WHERE baseline_id = {baseline_id}),
grid AS (
  SELECT feature, (i - 1)::INTEGER AS bin, bins[i] AS lo, bins[i + 1] AS hi, len(bins) - 1 AS nb,
         counts[i]::DOUBLE / list_sum(counts) AS e, bins[1] AS first_edge, bins[len(bins)] AS last_edge
  FROM base, range(1, 1000) t(i) WHERE i < len(bins)
),
groups AS (
  SELECT {k}a.feature, count(*) AS n,
         count(*) FILTER (WHERE a.value IS NOT NULL AND NOT isnan(a.value)
           AND (a.value < b.bins[1] OR a.value > b.bins[len(b.bins)])) AS n_out_of_range
  FROM actual a JOIN base b ON b.feature = a.feature GROUP BY {k}a.feature
),
cells AS (
  SELECT {gk}g.feature, g.n, g.n_out_of_range, c.bin, c.e,
         (SELECT count(*) FROM actual a WHERE {on}a.feature = g.feature AND a.value >= c.lo
            AND (a.value < c.hi OR (c.bin = c.nb - 1 AND a.value = c.hi)))::DOUBLE / greatest(g.n, 1) AS a
  FROM groups g JOIN grid c ON c.feature = g.feature
)
SELECT {k}feature, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi, any_value(n) AS n,
       any_value(n_out_of_range) AS n_out_of_range
FROM cells GROUP BY {k}feature
"""



PSI_STORED_BASELINE_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + stored_psi_sql(
    "SELECT feature, value FROM long WHERE split = 'drift'", [], 43
)

ROLLING_PSI_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + TRAIN_BINS_CTE + """,
drift_num AS (
  SELECT *, row_number() OVER (ORDER BY TX_DATETIME, TRANSACTION_ID) AS rn, count(*) OVER () AS n_rec
  FROM feats WHERE split = 'drift'
),
checkpoints AS (
  SELECT DISTINCT c FROM drift_num, range(10, 100000000, 10) t(c) WHERE c <= n_rec AND c >= rn AND c - 19 <= rn
),
windowed AS (
  SELECT p.c AS checkpoint, w.* FROM checkpoints p JOIN drift_num w ON w.rn BETWEEN greatest(1, p.c - 19) AND p.c
),""" + _psi_sql(
    "SELECT checkpoint, feature, value FROM (SELECT checkpoint, TX_AMOUNT, TX_TIME_SECONDS, TX_HOUR, TX_DAY, "
    "TX_DAYOFWEEK, TX_MONTH, TX_IS_WEEKEND FROM windowed) UNPIVOT INCLUDE NULLS (value FOR feature IN "
    "(TX_AMOUNT, TX_TIME_SECONDS, TX_HOUR, TX_DAY, TX_DAYOFWEEK, TX_MONTH, TX_IS_WEEKEND))",
    "checkpoint",
)
