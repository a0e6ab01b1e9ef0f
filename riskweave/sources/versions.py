"""Folders whose content is replaced in one step.

A new version is written to a folder of its own beside the earlier ones.  Only when
all of it is there does one empty marker file put it in use, so a reader always gets
a whole version, also while the next one is written or after its writing broke off.
Earlier versions stay readable until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_MARKERS = "_in_use"


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def markers(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished parts of a folder, in ascending order."""
    fs, where = _file_system(spark, f"{root}/{_MARKERS}")
    return sorted(status.getPath().getName() for status in fs.listStatus(where)) if fs.exists(where) else []


def mark(spark: SparkSession, root: str, name: str) -> None:
    """Declare a part of a folder finished; doing so again changes nothing."""
    fs, where = _file_system(spark, f"{root}/{_MARKERS}/{name}")
    fs.create(where, True).close()


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put it in use; returns the folder."""
    before = markers(spark, root)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    write(f"{root}/{name}")
    mark(spark, root, name)
    return f"{root}/{name}"


def in_use(spark: SparkSession, root: str) -> str:
    """The folder of the version in use."""
    found = markers(spark, root)
    if not found:
        raise FileNotFoundError(f"no finished version under {root}")
    return f"{root}/{found[-1]}"
