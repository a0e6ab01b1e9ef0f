"""Parsing timestamp text into ``timestamp_ntz`` values, strictly or leniently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp(text: Column, strict: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or the ``T``-separated form) without any time zone.

    The result is a ``timestamp_ntz``: the wall-clock value in the text, the
    same in every session time zone.  Invalid text (an impossible date, words,
    an empty string) gives null in lenient mode; in strict mode it fails the
    job, whatever the session's ANSI setting.
    """
    parsed = text.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid timestamp text: '"), text, F.lit("'")))).otherwise(parsed)
