"""Jobs over the scoring-request log: validation, rejection counts and request drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path, shared_dir, written
from riskweave.functions.calendar import FEATURES
from riskweave.functions.request_body import validate
from riskweave.operators.drift import histogram, long_values, psi_from_counts
from riskweave.operators.ranking import join_on_keys, running_totals
from riskweave.plans.drift import checked_baseline, rolling_from_records, stored_psi_sql
from riskweave.sources.tables import load_table

REQUEST_ORDER = ["received_at", "request_id"]


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(load_table(spark, data_dir, "score_requests"))


def validate_requests(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Every request with ``valid``, its reason codes and the typed fields.

    Invalid requests are also written with their errors, to ``rejected_dir`` or
    else to a new folder under the shared one.  Every body is parsed once.
    """
    checked = written(checked_requests(spark, data_dir), "checked-requests")
    rejected_dir = rejected_dir or f"{new_work_path(spark, 'rejected-requests')}/requests"
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(rejected_dir)
    return checked.select("request_id", "received_at", "valid", "errors", *FEATURES)


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests counted by reason code, retries included."""
    rejected = checked_requests(spark, data_dir).filter(~F.col("valid"))
    return rejected.select(F.explode(F.array_distinct("errors")).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(spark, data_dir).filter(F.col("valid")).select(
        "request_id", "received_at", "terminal_id", *FEATURES
    )


def valid_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid requests with ``copies``, the number of identical rows (retries) of each.

    Retries are exact repeats of the raw row, so the raw log is collapsed
    first -- a plain aggregate on raw columns whose partial step runs before
    the shuffle -- and each distinct body is parsed and validated once.
    """
    raw = load_table(spark, data_dir, "score_requests")
    collapsed = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return validate(collapsed).filter(F.col("valid")).select(
        "request_id", "received_at", "terminal_id", "copies", *FEATURES
    )


def numbered_copies(
    copies: DataFrame, group_cols: list[str] | None = None, broadcast_offsets: bool = True,
) -> DataFrame:
    """Add ``first``, the number from 1 (within the group, in (received_at, request_id)
    order) of each distinct request's first copy, and ``n_records``, all copies in the group.

    A request retried a million times costs one row, not a million, in the
    ranking.  The table feeds several branches (ranking, bucket totals, record
    counts), so it is checkpointed once rather than recomputed by each.
    """
    group_cols = list(group_cols or [])
    shared_dir(copies.sparkSession)
    collapsed = copies.checkpoint()
    cum = running_totals(
        collapsed, REQUEST_ORDER, ["copies"], group_cols, prefix="_before_", inclusive=False,
        broadcast_offsets=broadcast_offsets, size_from=collapsed,
    )
    totals = collapsed.groupBy(*group_cols).agg(F.sum("copies").alias("n_records"))
    joined = join_on_keys(cum, totals, group_cols, broadcast=broadcast_offsets)
    return joined.withColumn("first", F.col("_before_copies") + 1).drop("_before_copies")


def request_rolling_psi(spark: SparkSession, data_dir: str, baseline_id: int = 43) -> DataFrame:
    """Rolling request drift in batch: PSI over the last 20 valid requests at every 10th."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    records = numbered_copies(valid_copies(spark, data_dir).drop("terminal_id"))
    return rolling_from_records(records, baseline, "first", "n_records", copies="copies")


def rolling_psi_by_terminal(spark: SparkSession, data_dir: str, baseline_id: int = 43) -> DataFrame:
    """Rolling request drift with a separate count window per sending terminal."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    valid = valid_copies(spark, data_dir).filter(F.col("terminal_id").isNotNull())
    records = numbered_copies(valid, ["terminal_id"], broadcast_offsets=False)
    return rolling_from_records(records, baseline, "first", "n_records", copies="copies", group_cols=["terminal_id"])


def request_daily_psi(spark: SparkSession, data_dir: str, baseline_id: int = 43) -> DataFrame:
    """PSI of each feature over each day's valid requests against a stored baseline."""
    baseline = checked_baseline(spark, data_dir, baseline_id)
    valid = valid_requests(spark, data_dir).withColumn("day", F.to_date("received_at"))
    counts = histogram(long_values(valid, ["day"]), baseline, ["day"])
    return psi_from_counts(counts, baseline, ["day"]).select("day", "feature", "psi", "n", "n_out_of_range")


# Reference SQL (DuckDB).  Validation uses DuckDB's JSON type inspection; the
# drift queries bin window values against the stored baseline directly.
_FIELD_TYPES = [
    ("TX_AMOUNT", "DOUBLE"), ("TX_TIME_SECONDS", "BIGINT"), ("TX_HOUR", "INTEGER"), ("TX_DAY", "INTEGER"),
    ("TX_DAYOFWEEK", "INTEGER"), ("TX_MONTH", "INTEGER"), ("TX_IS_WEEKEND", "INTEGER"),
]


def _field_sql(name: str, sql_type: str) -> tuple[str, str]:
    t = f"json_type(payload, '$.{name}')"
    txt = f"try_cast(json_extract_string(payload, '$.{name}') AS DECIMAL(38,9))"
    if sql_type == "DOUBLE":
        v = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(payload, '$.{name}')::DOUBLE "
             f"WHEN {t} = 'VARCHAR' AND {txt} IS NOT NULL THEN try_cast(json_extract_string(payload, '$.{name}') AS DOUBLE) END")
    else:
        num = f"try_cast(json_extract(payload, '$.{name}')::VARCHAR AS DECIMAL(38,9))"
        d = (f"(CASE WHEN {t} = 'BOOLEAN' THEN CASE WHEN json_extract(payload, '$.{name}')::VARCHAR = 'true' THEN 1 ELSE 0 END "
             f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {num} WHEN {t} = 'VARCHAR' THEN {txt} END)")
        v = f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {sql_type}) END"
    cols = f"CASE WHEN is_obj THEN {t} END AS {name}_t, CASE WHEN is_obj THEN {v} END AS {name}_v"
    err = (f"CASE WHEN {name}_t IS NULL THEN '{name}:missing' WHEN {name}_t = 'NULL' THEN '{name}:null' "
           f"WHEN {name}_v IS NULL THEN '{name}:type' END")
    return cols, err


_FIELDS = [_field_sql(n, t) for n, t in _FIELD_TYPES]

VALIDATED_CTE = f"""
r0 AS (
  SELECT request_id, received_at, terminal_id,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END AS payload
  FROM score_requests
),
r AS (SELECT *, json_type(payload) = 'OBJECT' AS is_obj FROM r0),
f AS (SELECT *, {", ".join(c for c, _ in _FIELDS)} FROM r),
e AS (
  SELECT *, CASE WHEN is_obj THEN list_filter([{", ".join(e for _, e in _FIELDS)}], lambda x: x IS NOT NULL)
         ELSE ['body'] END AS errors
  FROM f
),
validated AS (
  SELECT request_id, received_at, terminal_id, len(errors) = 0 AS valid, errors,
         {", ".join(f"CASE WHEN len(errors) = 0 THEN {n}_v END AS {n}" for n, _ in _FIELD_TYPES)}
  FROM e
)
"""

VALIDATE_REQUESTS_SQL = "WITH " + VALIDATED_CTE + """
SELECT request_id, received_at, valid, errors, TX_AMOUNT, TX_TIME_SECONDS, TX_HOUR, TX_DAY, TX_DAYOFWEEK,
       TX_MONTH, TX_IS_WEEKEND FROM validated
"""

REQUEST_REJECTION_SUMMARY_SQL = "WITH " + VALIDATED_CTE + """
SELECT code, count(*) AS n_requests
FROM (SELECT request_id, unnest(list_distinct(errors)) AS code, row_number() OVER () AS rid FROM validated WHERE NOT valid)
GROUP BY code
"""


def _long_valid(extra: str) -> str:
    cols = ", ".join(f"{n}::DOUBLE AS {n}" for n, _ in _FIELD_TYPES)
    names = ", ".join(n for n, _ in _FIELD_TYPES)
    return (f"SELECT * FROM (SELECT {extra}, {cols} FROM numbered) "
            f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({names}))")


def _rolling_requests_sql(partition: str, keys: list[str]) -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    key_sel = "".join(f"{c}, " for c in keys)
    numbered = f"""
numbered AS (
  SELECT *, row_number() OVER ({part}ORDER BY received_at, request_id) AS rn,
         count(*) OVER ({part.strip()}) AS n_rec
  FROM valid
),
checkpoints AS (SELECT DISTINCT {key_sel}c FROM numbered, range(10, 100000000, 10) t(c) WHERE c <= n_rec AND c >= rn AND c - 19 <= rn),
windowed AS (
  SELECT {"".join(f"p.{c}, " for c in keys)}p.c AS checkpoint, w.* EXCLUDE ({", ".join(keys + ["rn", "n_rec"]) if keys else "rn, n_rec"})
  FROM checkpoints p JOIN numbered w ON {"".join(f"w.{c} = p.{c} AND " for c in keys)}w.rn BETWEEN greatest(1, p.c - 19) AND p.c
)
"""
    names = ", ".join(n for n, _ in _FIELD_TYPES)
    cols = ", ".join(f"{n}::DOUBLE AS {n}" for n, _ in _FIELD_TYPES)
    actual = (f"SELECT * FROM (SELECT {key_sel}checkpoint, {cols} FROM windowed) "
              f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({names}))")
    return numbered + "," + stored_psi_sql(actual, keys + ["checkpoint"], 43)


REQUEST_ROLLING_PSI_SQL = (
    "WITH " + VALIDATED_CTE + ", valid AS (SELECT * FROM validated WHERE valid),"
    + _rolling_requests_sql("", []).replace(
        "SELECT checkpoint, feature, sum(", "SELECT checkpoint, feature, sum("
    )
)

ROLLING_PSI_BY_TERMINAL_SQL = (
    "WITH " + VALIDATED_CTE + ", valid AS (SELECT * FROM validated WHERE valid AND terminal_id IS NOT NULL),"
    + _rolling_requests_sql("terminal_id", ["terminal_id"])
)

REQUEST_DAILY_PSI_SQL = "WITH " + VALIDATED_CTE + """,
numbered AS (SELECT received_at::DATE AS day, * FROM validated WHERE valid),""" + stored_psi_sql(
    _long_valid("day"), ["day"], 43
)
