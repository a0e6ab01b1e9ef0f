"""Structured Streaming jobs over the scoring-request log.

* :func:`stream_score` validates every arriving request once, scores the valid ones
  with a model bundle loaded once at start, and appends both kinds to their own
  table.  Each micro-batch has its own folder in both tables, which it replaces when
  it is run again after a failure, so nothing is lost or repeated.
* :func:`stream_totals` keeps the running count of scored requests and the
  sum of their probabilities in checkpointed aggregation state and rewrites a
  one-row totals table after every micro-batch.
* :func:`stream_drift` keeps the rolling PSI of all requests up to date.  A request
  may arrive late and shift the numbers of all after it, so every micro-batch counts
  anew from its earliest request on, and from nowhere before.

Sources here are file streams over the request log folder; any streaming
DataFrame with the request columns can be passed to the ``start_*`` functions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path
from riskweave.functions.calendar import FEATURES, whole_hour
from riskweave.functions.request_body import validate
from riskweave.plans.drift import ROLLING_SIZE, ROLLING_STEP, checked_baseline, rolling_from_records
from riskweave.plans.requests import REQUEST_ORDER, numbered_copies
from riskweave.plans.scoring import saved_bundle, score_requests
from riskweave.sources.bundle import load_bundle
from riskweave.sources.tables import SCORE_REQUESTS_SCHEMA, table_path
from riskweave.sources.versions import in_use, mark, markers, publish


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single ``.parquet`` file as a one-file glob."""
    if path.endswith(".parquet"):
        stem = path[: -len(".parquet")]
        return f"{stem[:-1]}[{stem[-1]}].parquet"
    return path


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests arriving as Parquet files under ``path`` (a folder, glob or single file)."""
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(requests: DataFrame, take, checkpoint: str):
    return requests.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _write_rejected(checked: DataFrame, out_dir: str, batch_id: int) -> None:
    rejected = checked.filter(~F.col("valid")).select("request_id", "received_at", "terminal_id", "payload", "errors")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")


def start_rejections(requests: DataFrame, out_dir: str):
    """Append invalid requests with their errors to their own table (trigger: all available data)."""
    return _start(requests, lambda batch, n: _write_rejected(validate(batch), out_dir, n), f"{out_dir}/_checkpoints/rejected")


def start_scoring(requests: DataFrame, bundle_path: str, out_dir: str):
    """Append scored requests to one table and rejected ones to another (trigger: all available data).

    A body is parsed once for both.  The micro-batch counts as done only when both
    parts are written; until then a restart writes both again, to the same folders.
    """
    bundle = load_bundle(requests.sparkSession, bundle_path)

    def take(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch).persist(StorageLevel.DISK_ONLY)
        try:
            score_requests(bundle, checked).write.mode("overwrite").parquet(f"{out_dir}/scored/batch={batch_id}")
            _write_rejected(checked, out_dir, batch_id)
        finally:
            checked.unpersist()

    return _start(requests, take, f"{out_dir}/_checkpoints/scoring")


SCORED_SCHEMA = "request_id long, received_at timestamp_ntz, fraud_probability double, fraud_prediction int, decision_threshold double"
REJECTED_SCHEMA = "request_id long, received_at timestamp_ntz, terminal_id long, payload string, errors array<string>"


def stream_rejections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests that the streaming scorer rejects, with their error codes."""
    out = out_dir or new_work_path(spark, "stream-rejections")
    _run(start_rejections(request_stream(spark, table_path(data_dir, "score_requests")), out))
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{out}/rejected").select("request_id", "received_at", "errors")


def stream_score(spark: SparkSession, data_dir: str, bundle_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the request log as a stream with a saved bundle; return the scored table."""
    bundle_path = bundle_path or saved_bundle(spark, data_dir)
    out = out_dir or new_work_path(spark, "stream-score")
    _run(start_scoring(request_stream(spark, table_path(data_dir, "score_requests")), bundle_path, out))
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{out}/scored").drop("batch")


def start_totals(scored: DataFrame, out_dir: str):
    """Running totals of scored requests, rewritten as a one-row table after every micro-batch."""
    totals = scored.groupBy().agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("fraud_probability").alias("probability_sum")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("request_count").cast("long"), F.coalesce("probability_sum", F.lit(0.0)).alias("probability_sum")
        ).write.mode("overwrite").parquet(f"{out_dir}/totals")

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/totals")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def stream_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request log as a stream and keep running totals of the scored requests."""
    out = out_dir or new_work_path(spark, "stream-totals")
    stream_score(spark, data_dir, out_dir=f"{out}/score")
    scored = spark.readStream.schema(SCORED_SCHEMA).parquet(f"{out}/score/scored")
    _run(start_totals(scored, out))
    return spark.read.parquet(f"{out}/totals")


RECORDS_SCHEMA = "received_at timestamp_ntz, request_id long, " + ", ".join(f"{f} double" for f in FEATURES)
SERIES_SCHEMA = "checkpoint long, feature string, psi double, n int"


def _publish_latest(latest: DataFrame, out_dir: str) -> None:
    publish(latest.sparkSession, f"{out_dir}/latest", lambda path: latest.coalesce(1).write.parquet(path))


def start_drift(requests: DataFrame, baseline: DataFrame, out_dir: str):
    """Keep the drift series and each feature's latest PSI up to date after every micro-batch.

    Valid requests are stored by day, with their number in every hour.  From the hour
    counts follows how many requests lie before the earliest of a micro-batch; those
    from shortly before it on are read again, numbered and counted.  The rows made
    from them replace all later ones of the series.  A batch that is run again after a
    restart replaces what it wrote before.
    """
    spark = requests.sparkSession
    baseline = spark.createDataFrame(baseline.select("feature", "bins", "counts").collect(), baseline.select("feature", "bins", "counts").schema)
    if not markers(spark, f"{out_dir}/latest"):
        _publish_latest(baseline.select("feature", F.lit(0.0).alias("psi")), out_dir)
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = validate(batch).filter(F.col("valid")).select(*REQUEST_ORDER, *[F.col(f).cast("double").alias(f) for f in FEATURES])
        valid.withColumn("day", F.to_date("received_at")).write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/records/batch={batch_id}")
        arrived = spark.read.schema(RECORDS_SCHEMA).parquet(f"{out_dir}/records/batch={batch_id}")
        # One row per hour and micro-batch: bounded by the calendar, not by the number of requests.
        arrived.groupBy(whole_hour(F.col("received_at")).alias("hour")).count().coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/hours/batch={batch_id}")
        hours = spark.read.schema("hour timestamp_ntz, count long, batch int").parquet(f"{out_dir}/hours").filter(F.col("batch") <= batch_id)
        counts = sorted((r["hour"], r["n"], r["new"]) for r in hours.groupBy("hour").agg(F.sum("count").alias("n"), F.max("batch").alias("new")).collect())
        changed = [i for i, (_, _, newest) in enumerate(counts) if newest == batch_id]
        if changed:
            start, context = changed[0], 0
            while start > 0 and context < ROLLING_SIZE + ROLLING_STEP:
                start -= 1
                context += counts[start][1]
            since, before = counts[start][0], sum(n for _, n, _ in counts[:start])
            total = sum(n for _, n, _ in counts)
            records = spark.read.schema(f"{RECORDS_SCHEMA}, day date, batch int").parquet(f"{out_dir}/records")
            since_then = F.col("received_at") >= F.lit(str(since)).cast("timestamp_ntz")
            tail = records.filter((F.col("batch") <= batch_id) & (F.col("day") >= F.lit(since.date())) & since_then).drop("batch", "day")
            copies = tail.groupBy(*tail.columns).agg(F.count(F.lit(1)).alias("copies"))
            numbered = numbered_copies(copies).withColumns({"first": F.col("first") + before, "n_records": F.lit(total)})
            series = rolling_from_records(numbered, baseline, "first", "n_records", copies="copies")
            # Windows that end before the changed hour stand as they are; the context may even lack their beginning.
            series.filter(F.col("checkpoint") > before + context).write.mode("overwrite").parquet(f"{out_dir}/series/batch={batch_id}")
        mark(spark, f"{out_dir}/series", f"{batch_id:012d}")
        newest = drift_series(spark, out_dir).filter(F.col("checkpoint") == sum(n for _, n, _ in counts) // ROLLING_STEP * ROLLING_STEP)
        _publish_latest(baseline.select("feature").join(newest, "feature", "left").select("feature", F.coalesce("psi", F.lit(0.0)).alias("psi")), out_dir)

    return _start(requests, take, f"{out_dir}/_checkpoints/drift")


def drift_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rolling PSI of all requests taken in so far; it can be read while the stream runs."""
    done = markers(spark, f"{out_dir}/series")
    if not done:
        return spark.createDataFrame([], SERIES_SCHEMA)
    rows = spark.read.schema(f"{SERIES_SCHEMA}, batch int").parquet(f"{out_dir}/series").filter(F.col("batch") <= int(done[-1]))
    newest = rows.groupBy("checkpoint", "feature").agg(F.max_by(F.struct("psi", "n"), "batch").alias("r"))
    return newest.select("checkpoint", "feature", "r.psi", "r.n")


def latest_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each feature's PSI at the last checkpoint so far."""
    return spark.read.schema("feature string, psi double").parquet(in_use(spark, f"{out_dir}/latest"))


def stream_drift(spark: SparkSession, data_dir: str, baseline_id: int = 43, out_dir: str | None = None) -> DataFrame:
    """Rolling PSI over the request stream at every tenth valid request, with a latest-value table."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    out = out_dir or new_work_path(spark, "stream-drift")
    _run(start_drift(request_stream(spark, table_path(data_dir, "score_requests")), baseline, out))
    return drift_series(spark, out)


def latest_psi(spark: SparkSession, data_dir: str, baseline_id: int = 43, out_dir: str | None = None) -> DataFrame:
    """Each feature's current drift on the request stream; 0.0 before the tenth valid request."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    out = out_dir or new_work_path(spark, "latest-psi")
    _run(start_drift(request_stream(spark, table_path(data_dir, "score_requests")), baseline, out))
    return latest_drift(spark, out)
