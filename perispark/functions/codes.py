"""Code lists shared by validation, decoding, delivery and retry.

The numbers and labels below must stay exactly as the devices and the audit
store use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes raised by the ingestion checks.
PATIENT_NOT_IN_SYSTEM = 1
MALFORMED_XML = 2
INVALID_PATIENT_ID = 3
MISSING_LAST_NAME = 4
MISSING_DOB = 5
MISSING_PATIENT_ID = 6
MISSING_STUDY_TIME = 7
MISSING_STUDY_DATE = 8
MISSING_EYE = 9
MISSING_PATTERN = 10
MISSING_STRATEGY = 11
MISSING_IMAGE = 12
PATIENT_UNKNOWN = 13
BAD_PATIENT_ID = 14
SURNAME_DIFFERS = 15
DOB_DIFFERS = 16
UNKNOWN_DIALECT = 17

# Required exam fields and the code raised when each is null or empty, in code order.
REQUIRED_FIELDS: tuple[tuple[str, int], ...] = (
    ("last_name", MISSING_LAST_NAME),
    ("dob", MISSING_DOB),
    ("patient_id", MISSING_PATIENT_ID),
    ("study_time", MISSING_STUDY_TIME),
    ("study_date", MISSING_STUDY_DATE),
    ("eye", MISSING_EYE),
    ("test_name", MISSING_PATTERN),
    ("test_type", MISSING_STRATEGY),
    ("file_reference", MISSING_IMAGE),
)

# Default patient identifier rule: one to nine ASCII digits, the whole value.
DEFAULT_ID_PATTERN = "[0-9]{1,9}"

# HFA test pattern codes and their labels.
PATTERN_LABELS: dict[int, str] = {
    2: "30-2 Thu",
    4: "Peripheral 60-4 Threshold Test",
    8: "Macula",
    10: "10-2",
    13: "Central 40 Point Screening Test",
    14: "Peripheral 60 Point Screening Test",
    17: "Full Field 81 Point Screening Test",
    18: "Full Field 120 Point Screening Test",
    20: "S S-24-2 Thr",
    23: "Central 76 Point Screening Test",
    25: "Central 24-2 Threshold Test",
    28: "Esterman Monocular",
    29: "Esterman Binocular",
    30: "60-4",
    32: "ANAT Threshold",
    84: "Custom Threshold Test",
}

# HFA test strategy codes and their labels.
STRATEGY_LABELS: dict[int, str] = {
    1: "Full-Threshold",
    2: "FASTPAC",
    4: "SITA-Standard",
    5: "Full From Prior",
    6: "SITA-Fast",
    7: "Three Zone",
    8: "Quantify Defects",
}

# Resource types of the delivery log.
RESOURCE_TYPES: dict[int, str] = {1: "media", 2: "diagnosticReport"}
DIAGNOSTIC_REPORT = 2

# Retry waiting times in seconds after 1, 2, ... 9 or more recorded errors.
BACKOFF_SECONDS: tuple[int, ...] = (5, 10, 20, 60, 120, 240, 480, 960, 86400)


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in sorted(mapping.items()):
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def strict_int(code: Column) -> Column:
    """The integer of an optional sign and ASCII digits, else null (no padding allowed)."""
    return F.when(code.rlike(r"\A[+-]?[0-9]+\z"), code.try_cast("int"))


def decode_code(code: Column, labels: dict[int, str]) -> Column:
    """Label of a device code string; null for non-numeric text or unknown integers."""
    return F.try_element_at(_literal_map(labels), strict_int(code))


def decode_pattern(code: Column, labels: dict[int, str] = PATTERN_LABELS) -> Column:
    return decode_code(code, labels)


def decode_strategy(code: Column, labels: dict[int, str] = STRATEGY_LABELS) -> Column:
    return decode_code(code, labels)


def resource_name(type_id: Column) -> Column:
    return F.try_element_at(_literal_map(RESOURCE_TYPES), type_id)


def backoff_delay(n_errors: Column, schedule: tuple[int, ...] = BACKOFF_SECONDS) -> Column:
    """Seconds to wait after ``n_errors`` recorded errors; null when there are none."""
    steps = F.array(*[F.lit(s) for s in schedule])
    return F.when(n_errors > 0, F.get(steps, (F.least(n_errors, F.lit(len(schedule))) - 1).cast("int")))
