"""Session helpers: where jobs may write, and how many partitions to aim for."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables (split folders, model bundles, stream
    checkpoints) put them under this folder so that every executor can reach
    them and lineage can be cut by a written table.  A session without the
    setting gets a fresh folder only when it runs in local mode; on a cluster
    the setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="riskweave-")
    sc.setCheckpointDir(local)
    return local


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/riskweave/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def target_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range exchanges: the session's shuffle setting."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


#: Bytes of rows that Spark hands to a Python worker at once, where the session keeps Spark's own 64 MB.
ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs that run Python on executors need it.  The archive is built once per
    application in a temporary file of the driver, and Spark hands it to the
    executors, so no shared folder has to be reachable by plain file calls.
    Rows reach the workers in smaller batches than by default, since a worker holds
    several copies of a batch of long texts; a session's own setting stays.
    """
    if spark.conf.get(_ARROW_BATCH, None) == "67108864b":
        spark.conf.set(_ARROW_BATCH, str(ARROW_BATCH_BYTES))
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="riskweave-code-"), "riskweave.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("riskweave", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    What follows starts from files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    path = f"{new_work_path(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow written table for broadcast when its counted rows allow it.

    A larger one is returned as it is and joins by a shuffle.
    """
    return broadcast(df) if df.count() <= most_rows else df
