"""Removing single rows from a table whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.context import broadcast_if_small, written

#: Column that holds a row's key while a job decides which rows stay.
ROW_KEY = "_kept_row_key"
_FILE = "_kept_row_file"
#: Rows that one file can number; the file's own number stands above them.
FILE_ROWS = 1 << 40


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The table with a long key of its own for every row, the same at every read.

    The key is the row's place in its Parquet file.  A table that is not read
    straight from such files is written first.
    """
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or "parquet" not in plan.toString():
        docs = written(docs, "keyed-rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(ROW_KEY))
    paths = sorted(row[0] for row in placed.select(_FILE).distinct().collect())
    files = docs.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), f"{_FILE} string, _file_number long")
    return placed.join(F.broadcast(files), _FILE).select(*docs.columns, (F.col("_file_number") * FILE_ROWS + F.col(ROW_KEY)).alias(ROW_KEY))


def without_rows(keyed: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows whose key is not among the dropped ones, without their keys."""
    return keyed.join(broadcast_if_small(written(dropped.select(ROW_KEY), name)), ROW_KEY, "left_anti").drop(ROW_KEY)


def keep_first_of_group(keyed: DataFrame, grouped: DataFrame, order: list[Column], name: str) -> DataFrame:
    """One row of each group, the first in this order, and all rows without a group.

    grouped has (key, group) for the members of a group but the one whose
    key names it.
    """
    grouped = written(grouped, f"{name}-groups")
    members = written(grouped.union(grouped.select(F.col("group").alias(ROW_KEY), "group").distinct()), f"{name}-members")
    ranked = keyed.select(ROW_KEY, F.struct(*order, ROW_KEY).alias("rank")).join(broadcast_if_small(members), ROW_KEY)
    first = ranked.groupBy("group").agg(F.min("rank").alias("rank")).select(f"rank.{ROW_KEY}")
    return without_rows(keyed, members.join(first, ROW_KEY, "left_anti"), name)
