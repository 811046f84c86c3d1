"""From raw export files to exam rows.

The heavy step, parsing each file, runs once per listed row in the map stage,
before any shuffle, so the file bytes never cross the network.  Only the small
extracted fields are de-duplicated by ``(path, mtime)``; copies of a row in a
replayed listing carry identical bytes and so give identical fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import eye_from_filename, has_xml_extension, is_blank, whole_match
from perispark.functions.xmlprobe import XmlSpec, probe_xml
from perispark.operators.joins import spread_for_tasks

CZM_ROOT = "CZM-XML"
HFA_ROOT = "HFA_EXPORT"
CZM = "czm"
HFA = "hfa"
OTHER = "other"

_CZM = "/CZM-XML/DataSet/CZM_HFA_EMR_IOD/"
_HFA = "/HFA_EXPORT/PATIENT/"
_HFA_EXAM = _HFA + "STUDY/SERIES/FIELD_EXAM/"

# Field paths of both dialects.  ``pattern`` and ``strategy`` hold the CZM labels
# verbatim and the HFA integer codes; ``laterality`` exists only in CZM.
EXAM_SPEC = XmlSpec(fields={
    CZM_ROOT: (
        ("patient_id", _CZM + "Patient_M/patient_id"),
        ("first_name", _CZM + "Patient_M/patients_name/given_name"),
        ("last_name", _CZM + "Patient_M/patients_name/family_name"),
        ("dob", _CZM + "Patient_M/patients_birth_date"),
        ("study_date", _CZM + "GeneralStudy_M/study_date"),
        ("study_time", _CZM + "GeneralStudy_M/study_time"),
        ("laterality", _CZM + "GeneralSeries_M/laterality"),
        ("pattern", _CZM + "CZM_HFA_Series_M/test_name"),
        ("strategy", _CZM + "CZM_HFA_Series_M/test_strategy"),
        ("file_reference", _CZM + "ReferencedImage_M/file_reference"),
    ),
    HFA_ROOT: (
        ("patient_id", _HFA + "PATIENT_ID"),
        ("first_name", _HFA + "GIVEN_NAME"),
        ("last_name", _HFA + "LAST_NAME"),
        ("dob", _HFA + "BIRTH_DATE"),
        ("study_date", _HFA + "STUDY/VISIT_DATE"),
        ("study_time", _HFA_EXAM + "EXAM_TIME"),
        ("pattern", _HFA_EXAM + "STATIC_TEST/TEST_PATTERN"),
        ("strategy", _HFA_EXAM + "STATIC_TEST/TEST_STRATEGY"),
        ("file_reference", _HFA_EXAM + "/IMAGE_FILE_NAME"),
    ),
})

# The exam fields and the mean deviation, which CZM exports name in one of two ways.
_ANALYSIS = _CZM + "CZM_HFA_Analysis_M/"
DEVIATION_SPEC = XmlSpec(
    fields={CZM_ROOT: (*EXAM_SPEC.fields[CZM_ROOT], ("md", _ANALYSIS + "md"), ("long_md", _ANALYSIS + "mean_deviation")),
            HFA_ROOT: (*EXAM_SPEC.fields[HFA_ROOT], ("md", _HFA_EXAM + "STATIC_TEST/MD"))},
    counts=(("n_md", _ANALYSIS + "md"),))

EXAM_FIELDS = ("patient_id", "first_name", "last_name", "dob", "study_date", "study_time",
               "eye", "test_name", "test_type", "file_reference")


def export_files(exports: DataFrame) -> DataFrame:
    """Listing rows whose name ends in ``.xml`` in any letter case."""
    return exports.filter(has_xml_extension(F.col("file_name")))


def probe_exports(exports: DataFrame, spec: XmlSpec = EXAM_SPEC, spread: bool = True) -> DataFrame:
    """Parse every export once: one row per ``(path, mtime)`` with the probe struct ``x``.

    The input needs ``path, dir, file_name, mtime, content``.  Rows that a shuffle has
    dealt out already need no ``spread``.
    """
    files = export_files(exports)
    probed = (spread_for_tasks(files) if spread else files).select(
        "path", "mtime", "dir", "file_name", probe_xml(spec, "content").alias("x"))
    return probed.dropDuplicates(["path", "mtime"])


def dialect_of(root: Column, parsed: Column) -> Column:
    return (F.when(~parsed, F.lit(None).cast("string"))
            .when(root == CZM_ROOT, F.lit(CZM))
            .when(root == HFA_ROOT, F.lit(HFA))
            .otherwise(F.lit(OTHER)))


def check_wellformed(probed: DataFrame) -> DataFrame:
    return probed.select("path", "mtime", F.col("x.wellformed").alias("wellformed"),
                         F.col("x.root").alias("root"))


def detect_dialect(probed: DataFrame) -> DataFrame:
    return (probed.filter(F.col("x.wellformed"))
            .select("path", "mtime", dialect_of(F.col("x.root"), F.lit(True)).alias("dialect")))


def _hfa_fields(x: Column, file_name: Column) -> list[Column]:
    return [
        x["patient_id"].alias("patient_id"),
        x["first_name"].alias("first_name"),
        x["last_name"].alias("last_name"),
        x["dob"].alias("dob"),
        x["study_date"].alias("study_date"),
        x["study_time"].alias("study_time"),
        eye_from_filename(file_name).alias("eye"),
        x["pattern"].alias("pattern_code"),
        x["strategy"].alias("strategy_code"),
        codes.decode_pattern(x["pattern"]).alias("test_name"),
        codes.decode_strategy(x["strategy"]).alias("test_type"),
        x["file_reference"].alias("file_reference"),
    ]


def extract_czm(probed: DataFrame) -> DataFrame:
    x = F.col("x")
    return (probed.filter(x["wellformed"] & (x["root"] == CZM_ROOT))
            .select("path", "mtime",
                    *[x[n].alias(n) for n in ("patient_id", "first_name", "last_name", "dob",
                                              "study_date", "study_time")],
                    x["laterality"].alias("eye"), x["pattern"].alias("test_name"),
                    x["strategy"].alias("test_type"), x["file_reference"].alias("file_reference")))


def extract_hfa(probed: DataFrame) -> DataFrame:
    x = F.col("x")
    return (probed.filter(x["wellformed"] & (x["root"] == HFA_ROOT))
            .select("path", "mtime", *_hfa_fields(x, F.col("file_name"))))


def required_errors(row_fields: dict[str, Column]) -> list[Column]:
    """One nullable code per required field: the code when the field is missing."""
    return [F.when(is_blank(row_fields[name]), F.lit(code)) for name, code in codes.REQUIRED_FIELDS]


def identifier_error(patient_id: Column, pattern: str = codes.DEFAULT_ID_PATTERN) -> Column:
    """Code 14 when the identifier is present but does not wholly match ``pattern``."""
    return F.when(~is_blank(patient_id) & ~whole_match(patient_id, pattern), F.lit(codes.BAD_PATIENT_ID))


def recheck_identifier(exams: DataFrame, pattern: str) -> DataFrame:
    """The exams with code 14 given by ``pattern`` instead of the pattern they were read with."""
    others = F.array_remove("errors", codes.BAD_PATIENT_ID)
    return exams.withColumn("errors", F.array_sort(F.array_compact(F.array_append(others, identifier_error(F.col("patient_id"), pattern)))))


def collect_errors(candidates: list[Column]) -> Column:
    """Every failed rule as an ascending set of codes."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*candidates))))


def mean_deviation() -> Column:
    """The text of an export's mean deviation, from a probe with :data:`DEVIATION_SPEC`."""
    x = F.col("x")
    return F.when((x["root"] == CZM_ROOT) & (x["n_md"] == 0), x["long_md"]).otherwise(x["md"]).alias("mean_deviation")


def extract_exams(probed: DataFrame, id_pattern: str = codes.DEFAULT_ID_PATTERN, more: list[Column] | None = None) -> DataFrame:
    """Both dialects and unreadable files in one schema, with validation codes.

    One row per ``(path, mtime)`` of the probed input: ``dialect`` is ``czm``,
    ``hfa``, ``other`` (code 17) or null for a file that is not well-formed
    (code 2, ``parsed`` false).  Fields are null unless the dialect is known.
    ``more`` columns over the probed input are carried along.
    """
    x = F.col("x")
    parsed = x["wellformed"]
    dialect = dialect_of(x["root"], parsed)
    is_czm = dialect == F.lit(CZM)
    is_hfa = dialect == F.lit(HFA)
    names = ("patient_id", "first_name", "last_name", "dob", "study_date", "study_time", "eye",
             "pattern_code", "strategy_code", "test_name", "test_type", "file_reference")
    czm = {
        "patient_id": x["patient_id"], "first_name": x["first_name"], "last_name": x["last_name"],
        "dob": x["dob"], "study_date": x["study_date"], "study_time": x["study_time"],
        "eye": x["laterality"], "pattern_code": F.lit(None).cast("string"),
        "strategy_code": F.lit(None).cast("string"), "test_name": x["pattern"],
        "test_type": x["strategy"], "file_reference": x["file_reference"],
    }
    hfa = {
        "patient_id": x["patient_id"], "first_name": x["first_name"], "last_name": x["last_name"],
        "dob": x["dob"], "study_date": x["study_date"], "study_time": x["study_time"],
        "eye": eye_from_filename(F.col("file_name")), "pattern_code": x["pattern"],
        "strategy_code": x["strategy"], "test_name": codes.decode_pattern(x["pattern"]),
        "test_type": codes.decode_strategy(x["strategy"]), "file_reference": x["file_reference"],
    }
    fields = {n: F.when(is_czm, czm[n]).when(is_hfa, hfa[n]) for n in names}
    staged = probed.select(
        "path", "mtime", "dir", "file_name", parsed.alias("parsed"), dialect.alias("dialect"),
        *[fields[n].alias(n) for n in names], *(more or []))
    cols = {n: F.col(n) for n in names}
    validation = collect_errors(required_errors(cols) + [identifier_error(cols["patient_id"], id_pattern)])
    errors = (F.when(~F.col("parsed"), F.array(F.lit(codes.MALFORMED_XML)))
              .when(F.col("dialect") == F.lit(OTHER), F.array(F.lit(codes.UNKNOWN_DIALECT)))
              .otherwise(validation))
    return staged.withColumn("errors", errors)
