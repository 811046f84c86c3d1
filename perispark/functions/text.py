"""String column functions: identifiers, file names, encodings and message text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from perispark.functions.codes import strict_int

PLACEHOLDER_PREFIX = "__OE_PATIENT_ID_"
PLACEHOLDER_SUFFIX = "__"


def is_blank(c: Column) -> Column:
    """Missing means null or the empty string; white space counts as present."""
    return c.isNull() | (c == F.lit(""))


def whole_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; a trailing newline does not pass."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def has_xml_extension(name: Column) -> Column:
    return F.lower(name).endswith(".xml")


def pad_patient_id(patient_id: Column, width: int = 7) -> Column:
    """Zero-padded decimal of a signed 32-bit identifier; null when it does not parse."""
    value = strict_int(patient_id)
    return F.when(value.isNotNull(), F.format_string(f"%0{width}d", value))


def patient_placeholder(patient_id: Column) -> Column:
    """Reference to a patient that a later step resolves, built from the padded id."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), pad_patient_id(patient_id), F.lit(PLACEHOLDER_SUFFIX))


def eye_from_filename(file_name: Column) -> Column:
    """HFA exports name the eye: ``_OD_`` right, else ``_OU_`` both, else left."""
    return (F.when(file_name.contains("_OD_"), F.lit("R"))
            .when(file_name.contains("_OU_"), F.lit("B"))
            .otherwise(F.lit("L")))


def base_name(file_name: Column) -> Column:
    """File name without its last extension; a name without a dot is its own base."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def with_extension(file_name: Column, suffix: str) -> Column:
    return F.concat(base_name(file_name), F.lit(suffix))


def extension(file_name: Column) -> Column:
    return F.lower(F.regexp_extract(file_name, r"(\.[^.]*)\z", 1))


def encode_base64(data: Column) -> Column:
    """Standard base64 with padding on one line.

    Spark may break its base64 output into lines of 76 characters joined by
    CRLF; the breaks are removed with a plain string replace.
    """
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def xml_escape(value: Column) -> Column:
    """Escape a value for an XML attribute so that a parser returns it exactly.

    Besides the five special characters, tab, line feed and carriage return
    become character references, since a parser turns them into spaces in an
    attribute otherwise.
    """
    out = F.replace(value, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                    ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def strip_fhir_prefix(message: Column, prefix: str = "fhir:") -> Column:
    """Remove ``prefix`` from element names in start and end tags only."""
    return F.regexp_replace(message, r"<(/?)" + prefix, "<$1")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("long")


def utc_timestamp(value) -> Column:
    """A timestamp column for ``value``; a string or naive datetime is read as UTC.

    Parsing a literal with ``cast`` would use the session time zone, so the
    instant is computed here and passed as microseconds since the epoch.  A
    Column is returned unchanged.
    """
    return value if isinstance(value, Column) else F.timestamp_micros(F.lit(utc_micros(value)).cast("long"))


def utc_micros(value) -> int:
    """Microseconds since the epoch of a string, date or datetime, read as UTC where it names no zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
