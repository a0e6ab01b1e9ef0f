"""Validation of scoring-request bodies: one float and six integer fields.

A body must be a JSON object (surrounding white space allowed).  Field names
are case-sensitive and extra fields are ignored.  ``TX_AMOUNT`` takes a JSON
number or the text of a decimal number.  The six integer fields take an
integer, a number with a zero fraction (``14.0``), the text of either
(``"14"``, ``"14.0"``), or ``true`` / ``false`` as 1 / 0.  Each failing field
adds ``NAME:missing``, ``NAME:null`` or ``NAME:type``, in field order; a body
that is not an object gets ``['body']`` alone.  There are no range checks.

The body is parsed once into a ``VARIANT``, which keeps the JSON type of every
value, so all checks are plain column expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.calendar import FEATURES

AMOUNT = "TX_AMOUNT"
INTEGER_FIELDS = {
    "TX_TIME_SECONDS": "bigint",
    "TX_HOUR": "int",
    "TX_DAY": "int",
    "TX_DAYOFWEEK": "int",
    "TX_MONTH": "int",
    "TX_IS_WEEKEND": "int",
}
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
WHOLE_TEXT = r"^\s*([+-]?\d+)(?:\.0*)?\s*$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _kind(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return F.when(t.isin("DOUBLE", "FLOAT"), F.lit("DOUBLE")).when(t.startswith("DECIMAL"), F.lit("NUMBER")).when(t.isin(*NUMBER_TYPES), F.lit("NUMBER")).otherwise(t)


def _parsed(payload: Column) -> Column:
    """The body as a variant, or null when the text is not exactly one JSON value.

    The parser stops after the first value.  So the text is parsed as the first
    item of a list that ends in the text's own hash; anything more in the text
    keeps the hash from being the second item.
    """
    mark = F.xxhash64(payload)
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def _whole(value: Column, kind: Column, sql_type: str) -> Column:
    """A whole number from a JSON number or from text, or null; no digit is rounded away."""
    text = F.try_variant_get(value, "$", "string")
    double = F.when(kind == "DOUBLE", F.try_variant_get(value, "$", "double"))
    return F.when(kind == "DOUBLE", F.when(double == F.floor(double), double.try_cast(sql_type))).when(
        kind.isin("NUMBER", "STRING"), F.nullif(F.regexp_extract(text, WHOLE_TEXT, 1), F.lit("")).try_cast(sql_type)
    )


def validate(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Append ``valid``, ``errors`` and the seven typed fields (null unless valid).

    The work is staged in projections -- parse once, extract each field once,
    classify it once -- so every expression stays small and is shared.
    """
    body = requests.withColumn("_body", _parsed(F.col(payload)))
    body = body.withColumn("_object", F.col("_body").isNotNull() & F.schema_of_variant("_body").startswith("OBJECT"))
    fields = body.withColumns({f"_v_{f}": F.variant_get("_body", f"$.{f}", "variant") for f in FEATURES})
    kinds = fields.withColumns({f"_k_{f}": _kind(F.col(f"_v_{f}")) for f in FEATURES})

    typed = {}
    for f in FEATURES:
        v, k = F.col(f"_v_{f}"), F.col(f"_k_{f}")
        if f == AMOUNT:
            text = F.try_variant_get(v, "$", "string")
            typed[f"_t_{f}"] = F.when(k.isin("NUMBER", "DOUBLE"), F.try_variant_get(v, "$", "double")).when(
                (k == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")
            )
        else:
            sql_type = INTEGER_FIELDS[f]
            typed[f"_t_{f}"] = F.when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1).otherwise(0)).otherwise(
                _whole(v, k, sql_type)
            ).cast(sql_type)
    converted = kinds.withColumns(typed)

    def error(f: str) -> Column:
        v, t = F.col(f"_v_{f}"), F.col(f"_t_{f}")
        return (
            F.when(v.isNull(), F.lit(f"{f}:missing"))
            .when(F.is_variant_null(v), F.lit(f"{f}:null"))
            .when(t.isNull(), F.lit(f"{f}:type"))
        )

    errors = F.when(F.col("_object"), F.array_compact(F.array(*[error(f) for f in FEATURES]))).otherwise(
        F.array(F.lit("body"))
    )
    out = converted.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    out = out.withColumns({f: F.when(F.col("valid"), F.col(f"_t_{f}")) for f in FEATURES})
    helpers = ["_body", "_object"] + [f"_{p}_{f}" for p in "vkt" for f in FEATURES]
    out = out.drop(*helpers)
    # Emit the rows through a one-row ``inline``: later filters on ``valid`` or
    # the typed fields then stay above it instead of being pushed down and
    # re-expanded into the whole parse tree.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))
