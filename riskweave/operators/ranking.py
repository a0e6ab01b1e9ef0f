"""Exact row positions and running totals, computed without a single-task window.

A plain ``Window.orderBy(...)`` without ``partitionBy`` moves every row into one
task.  Here rows are range-partitioned on the whole ordering key, sorted and
numbered inside each partition, and written once.  The written table fixes every
row's place, so a lost executor cannot shift it.  A small table of row counts per
(partition, group) -- at most partitions + groups rows -- then gives the number
of rows before each partition.

The number of partitions grows with the number of rows.  The key should end in a
unique column (for example time plus transaction id); then even a single
timestamp shared by a third of all rows is spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.context import target_partitions, written

_ROW = "_rw_row"
_PART = "_rw_part"
_CNT = "_rw_cnt"
_FIRST = "_rw_first"
_PRIOR = "_rw_prior"
_GROUP_TOTAL = "_rw_group_total"

ROWS_PER_TASK = 2_000_000
#: ``monotonically_increasing_id`` holds the partition above this many bits, and the row's number in it below.
ROW_BITS = 33

OrderKey = str | tuple[str, str]


def desc(name: str) -> tuple[str, str]:
    """Order key in descending direction, for :func:`with_position`."""
    return (name, "desc")


def _sort_col(key: OrderKey) -> Column:
    return F.col(key[0]).desc() if isinstance(key, tuple) else F.col(key).asc()


def with_position(
    df: DataFrame,
    order_cols: Sequence[OrderKey],
    group_cols: Sequence[str] = (),
    out: str = "pos",
    start: int = 0,
    total_col: str | None = None,
    group_info: Callable[[DataFrame], DataFrame] | None = None,
    size_from: DataFrame | None = None,
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Append ``out``: the row's position within its group, counted from ``start``.

    ``order_cols`` holds column names, or ``desc(name)`` for descending keys;
    pass a unique key last, since ties beyond the keys are broken arbitrarily.
    ``total_col`` adds the row count of the row's group.  ``group_info`` may add
    columns computed from the per-group totals (a table of ``group_cols`` and
    ``total``, one row per group) -- quotas, for instance -- before they are
    joined back.  ``size_from`` is a DataFrame with about as many rows that is
    cheaper to count (for instance the raw table before de-duplication).
    ``broadcast_offsets`` broadcasts the offset table, bounded by partitions +
    groups; pass False when the number of groups is unbounded and let adaptive
    execution choose.
    """
    group_cols = list(group_cols)
    rows = (size_from if size_from is not None else df).count()
    parts = max(target_partitions(df.sparkSession), -(-rows // ROWS_PER_TASK))
    order = [_sort_col(k) for k in (*group_cols, *order_cols)]
    placed = written(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn(_ROW, F.monotonically_increasing_id()),
        "ordered",
    )
    placed = placed.withColumns({_PART: F.shiftright(_ROW, ROW_BITS), _ROW: F.col(_ROW).bitwiseAND(F.lit((1 << ROW_BITS) - 1))})

    counts = placed.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias(_CNT), F.min(_ROW).alias(_FIRST))
    in_group = Window.partitionBy(*group_cols)
    so_far = in_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(
        _PART,
        *group_cols,
        (F.sum(_CNT).over(so_far) - F.col(_CNT) - F.col(_FIRST)).alias(_PRIOR),
        F.sum(_CNT).over(in_group).alias(_GROUP_TOTAL),
    )
    if group_info is not None:
        totals = offsets.select(*group_cols, F.col(_GROUP_TOTAL).alias("total")).distinct()
        info = group_info(totals).drop("total")
        offsets = join_on_keys(offsets, info, group_cols, broadcast=True)

    result = join_on_keys(placed, offsets, [_PART, *group_cols], broadcast=broadcast_offsets).withColumn(
        out, (F.lit(start) + F.col(_PRIOR) + F.col(_ROW)).cast("long")
    )
    if total_col:
        result = result.withColumn(total_col, F.col(_GROUP_TOTAL))
    return result.drop(_PART, _ROW, _PRIOR, _GROUP_TOTAL)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast: bool) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left copy of each key."""
    keys = list(keys)
    if not keys:
        # One-row side (totals of an ungrouped input): an equi-join on a constant key.
        left = left.withColumn("_rk_one", F.lit(0))
        right = right.withColumn("_rk_one", F.lit(0))
        r = F.broadcast(right) if broadcast else right
        return left.join(r, "_rk_one", "inner").drop("_rk_one")
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    r = F.broadcast(renamed) if broadcast else renamed
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_rk_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    order_cols: Sequence[OrderKey],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "cum_",
    inclusive: bool = True,
    rows_per_bucket: int = 1 << 20,
    broadcast_offsets: bool = True,
    size_from: DataFrame | None = None,
) -> DataFrame:
    """Append running sums of ``sum_cols`` in order within each group.

    Rows are first numbered with :func:`with_position`; the number cut into
    buckets of ``rows_per_bucket`` rows gives a window key with bounded work per
    task.  Each bucket's totals are prefix-summed over a small table and added
    back.  ``inclusive=False`` leaves the current row out of its own sum.
    """
    group_cols = list(group_cols)
    idx, bucket = "_rt_idx", "_rt_bucket"
    numbered = with_position(
        df, order_cols, group_cols, out=idx, broadcast_offsets=broadcast_offsets, size_from=size_from
    ).withColumn(bucket, F.floor(F.col(idx) / F.lit(rows_per_bucket)).cast("long"))

    w = Window.partitionBy(*group_cols, bucket).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    within = numbered.select("*", *[F.sum(c).over(w).alias(f"_rt_in_{c}") for c in sum_cols])

    totals = numbered.groupBy(*group_cols, bucket).agg(*[F.sum(c).alias(f"_rt_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    boff = totals.select(
        *group_cols,
        bucket,
        *[(F.sum(f"_rt_t_{c}").over(wb) - F.col(f"_rt_t_{c}")).alias(f"_rt_off_{c}") for c in sum_cols],
    )
    joined = join_on_keys(within, boff, [*group_cols, bucket], broadcast=broadcast_offsets)
    out_cols = {}
    for c in sum_cols:
        total = F.col(f"_rt_off_{c}") + F.col(f"_rt_in_{c}")
        out_cols[f"{prefix}{c}"] = total if inclusive else total - F.col(c)
    drop = [idx, bucket] + [f"_rt_in_{c}" for c in sum_cols] + [f"_rt_off_{c}" for c in sum_cols]
    return joined.withColumns(out_cols).drop(*drop)
