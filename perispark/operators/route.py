"""Deciding where each export goes: archive, outgoing (retry) or error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.functions import codes

ARCHIVE = "archive"
OUTGOING = "outgoing"
ERROR = "error"
ROUTES = (ARCHIVE, OUTGOING, ERROR)


def has_any(errors: Column, *wanted: int) -> Column:
    return F.arrays_overlap(errors, F.array(*[F.lit(c) for c in wanted]))


def blocking(errors: Column) -> Column:
    """Errors that stop an export before the registry is asked."""
    return has_any(errors, codes.MALFORMED_XML, codes.MISSING_IMAGE, codes.UNKNOWN_DIALECT)


def filter_by_error(paired: DataFrame, code: int | str) -> DataFrame:
    """Rows whose errors contain ``code``, or any error for ``"any"``."""
    if isinstance(code, str) and code.strip().lower() == "any":
        cond = F.size("errors") > 0
    else:
        cond = F.array_contains("errors", int(code))
    return paired.filter(cond).select("path", "mtime", "errors")
