"""Jobs over paired and routed exams: pairing, routing, offline run, audit rows and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.jobs.common import DEFAULT_AS_OF, Tables, accepted, offline, paired
from perispark.jobs.intake import scan_exports
from perispark.operators import analytics, audit, pair, route
from perispark.operators.audit import REPORT_COLUMNS, report_rows


def pair_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each exam with the scan its file reference names in its folder, and whether it decodes."""
    return paired(spark, folder).select("path", "mtime", "file_reference", "image_path", "has_image", "errors")


def pair_sibling_images(spark: SparkSession, folder: str) -> DataFrame:
    """For malformed exports and those missing their image, the sibling ``.tif`` to quarantine too."""
    return pair.pair_sibling_images(paired(spark, folder), pair.latest_paths(Tables(spark, folder).images))


def filter_by_error(spark: SparkSession, folder: str, code: int | str = "any") -> DataFrame:
    """Exams carrying error ``code``, or any error for ``"any"``."""
    return route.filter_by_error(paired(spark, folder), code)


def describe_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every error of every exam with its description."""
    return audit.describe_errors(paired(spark, folder), Tables(spark, folder).fault_codes)


def route_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Archive or error for each export of the offline run."""
    return offline(spark, folder).select("path", "mtime", "route")


def offline_ingest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The offline run's routing of every export version, with payload name and placeholder."""
    return offline(spark, folder, as_of).select("path", "mtime", "report_time", "route", "errors",
                                                "payload_name", "placeholder")


def intake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected exams of a batch, per error code."""
    return analytics.intake_summary(offline(spark, folder), Tables(spark, folder).fault_codes)


def site_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Files received, accepted and rejected per clinic folder and day."""
    return analytics.site_daily_intake(offline(spark, folder))


def reject_reasons_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Validation failures per clinic folder, with their share and rank."""
    return analytics.reject_reasons_by_site(offline(spark, folder), Tables(spark, folder).fault_codes)


def exam_mix_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted exams by dialect, pattern, strategy and eye with all subtotals."""
    return analytics.exam_mix_cube(accepted(spark, folder))


def patient_exam_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's accepted exams in study order, with counts per eye."""
    return analytics.patient_exam_history(accepted(spark, folder))


def image_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its export each scan arrived, per clinic folder."""
    return analytics.image_arrival_lag(paired(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted exams and estimated distinct patients per clinic folder and day."""
    return analytics.approx_distinct_patients(accepted(spark, folder))


def export_dirs(spark: SparkSession, folder: str) -> DataFrame:
    return scan_exports(spark, folder).select("dir").distinct()


def resolve_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The registered folder id of each inbox folder holding exports."""
    return audit.resolve_directory(export_dirs(spark, folder), Tables(spark, folder).directories)


def register_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox folders of the current exports that are not yet registered."""
    return audit.register_directories(export_dirs(spark, folder), Tables(spark, folder).directories)


def audit_reports(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored report row and error codes of every export, with the inbox folder's id."""
    rows = report_rows(offline(spark, folder, as_of), Tables(spark, folder).directories)
    return rows.select("path", "mtime", *REPORT_COLUMNS, F.col("errors").alias("error_codes"))


# Reference SQL (DuckDB) stating what each job returns, over the tables as views.

RESOLVE_DIRECTORY_SQL = """
SELECT e.dir, min(d.id) AS directory_id
FROM (SELECT DISTINCT dir FROM exports WHERE lower(file_name) LIKE '%.xml') e
LEFT JOIN directories d ON d.dir_path = e.dir
GROUP BY e.dir
"""

REGISTER_DIRECTORIES_SQL = """
SELECT DISTINCT dir AS dir_path FROM exports
WHERE lower(file_name) LIKE '%.xml' AND dir NOT IN (SELECT dir_path FROM directories)
"""
