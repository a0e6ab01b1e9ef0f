"""Reading transactions exported as headered CSV text.

Exports come from tools that write columns in any order and leave the leftover
index column's header empty or call it ``Unnamed: 0``.  A folder may mix files of
different tools.  So the header of every file is read first, files with the same
header are read together, and their columns are bound by name.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskweave.functions.timestamps import parse_timestamp
from riskweave.sources.tables import TRANSACTIONS_SCHEMA

INDEX_HEADERS = ("Unnamed: 0", "")


def _strict_cast(name: str, dtype) -> F.Column:
    text = F.col(f"`{name}`")
    if dtype.typeName() == "timestamp_ntz":
        return parse_timestamp(text, strict=True)
    value = text.try_cast(dtype)
    bad = text.isNotNull() & value.isNull()
    message = F.concat(F.lit(f"cannot read column {name} from text '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(value)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under a path, by their first line.  Files without any line are left out."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    # Rows of a file keep their order within a task, and only the task with its first block sees the header.
    first = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.orderBy("file_path").toLocalIterator():
        found.setdefault(row["header"].lstrip("\ufeff"), []).append(unquote(row["file_path"]))
    return found


def _read_files(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    names = ["row_index" if name in INDEX_HEADERS else name for name in next(csv.reader([header]))]
    wanted = [f.name for f in TRANSACTIONS_SCHEMA.fields]
    missing, repeated = [n for n in wanted if n not in names], [n for n in wanted if names.count(n) > 1]
    if missing or repeated:
        raise ValueError(f"{files[0]}: {'lacks' if missing else 'repeats'} columns {', '.join(missing or repeated)}")
    # Columns that are not needed keep their place under a name that cannot clash.
    schema = StructType([StructField(n if n in wanted else f"_other_{i}", StringType()) for i, n in enumerate(names)])
    raw = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(files)
    return raw.select(*[_strict_cast(f.name, f.dataType).alias(f.name) for f in TRANSACTIONS_SCHEMA.fields])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV transaction exports into the ten typed columns.

    Files may differ in the order of their columns and in the index column's header.
    Empty fields are nulls, ``NaN`` is a float NaN, and text that cannot be read
    as its column's type fails the job instead of becoming null.  So does a file
    that lacks one of the columns.
    """
    tables = [_read_files(spark, header, files) for header, files in files_by_header(spark, path).items()]
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], TRANSACTIONS_SCHEMA)
