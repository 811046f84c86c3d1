"""Jobs over the inbox listing: file versions, well-formedness, dialects, fields and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import (base_name, encode_base64, eye_from_filename as eye_rule,
                                      is_blank, pad_patient_id as pad, patient_placeholder as placeholder,
                                      utc_day, whole_match)
from perispark.jobs.common import Tables, exams, listed_exports, probed
from perispark.operators import analytics, extract
from perispark.operators.audit import duplicate_of
from perispark.sources.versions import one_per_version

EXAM_COLUMNS = ["path", "mtime", "dir", "file_name", "parsed", "dialect", *extract.EXAM_FIELDS, "errors"]


def file_versions(df: DataFrame) -> DataFrame:
    """One row per ``(path, mtime)``; rows equal in both are copies of one listing."""
    return df.dropDuplicates(["path", "mtime"])


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export files waiting in the inboxes: one row per file version, with its size."""
    rows = listed_exports(spark, folder).select(
        "path", "mtime", "dir", "file_name", F.length("content").cast("long").alias("size_bytes"))
    return file_versions(rows)


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Scan files beside the exports: one row per file version, with size and TIFF signature."""
    head = F.hex(F.substring("content", 1, 4))
    rows = Tables(spark, folder).images.select(
        "path", "mtime", "dir", "file_name", F.length("content").cast("long").alias("size_bytes"),
        head.isin("49492A00", "4D4D002A").alias("is_tiff"))
    return file_versions(rows)


def check_wellformed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each export version is one well-formed XML document, and its root name."""
    return extract.check_wellformed(probed(spark, folder))


def detect_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Dialect of each well-formed export from its root element: czm, hfa or other."""
    return extract.detect_dialect(probed(spark, folder))


def extract_czm(spark: SparkSession, folder: str) -> DataFrame:
    """The ten exam fields of every well-formed CZM-XML export."""
    return extract.extract_czm(probed(spark, folder))


def extract_hfa(spark: SparkSession, folder: str) -> DataFrame:
    """The exam fields of every well-formed HFA_EXPORT export, codes decoded, eye from the name."""
    return extract.extract_hfa(probed(spark, folder))


def extract_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Every export version as one exam row with its fields and validation codes."""
    return exams(spark, folder).select(*EXAM_COLUMNS)


def eye_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """The eye an HFA export's file name names, per distinct export file name."""
    names = listed_exports(spark, folder).select("file_name").distinct()
    return names.select("file_name", eye_rule(F.col("file_name")).alias("eye"))


def decode_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern label of each distinct HFA pattern code."""
    found = extract_hfa(spark, folder).select("pattern_code").dropna().distinct()
    return found.select("pattern_code", codes.decode_pattern(F.col("pattern_code")).alias("label"))


def decode_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy label of each distinct HFA strategy code."""
    found = extract_hfa(spark, folder).select("strategy_code").dropna().distinct()
    return found.select("strategy_code", codes.decode_strategy(F.col("strategy_code")).alias("label"))


def known_dialect(df: DataFrame) -> DataFrame:
    return df.filter(F.col("dialect").isin(extract.CZM, extract.HFA))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Codes 4 to 12 of the required fields each parsed exam is missing."""
    e = known_dialect(exams(spark, folder))
    missing = extract.collect_errors(extract.required_errors({n: F.col(n) for n in extract.EXAM_FIELDS}))
    return e.select("path", "mtime", missing.alias("missing"))


def check_identifier(spark: SparkSession, folder: str, pattern: str = codes.DEFAULT_ID_PATTERN) -> DataFrame:
    """Code 14 for each present patient id that does not wholly match ``pattern``."""
    e = known_dialect(exams(spark, folder)).filter(~is_blank(F.col("patient_id")))
    bad = ~whole_match(F.col("patient_id"), pattern)
    return e.select("path", "mtime", "patient_id", bad.alias("bad_id"),
                    F.when(bad, F.lit(codes.BAD_PATIENT_ID)).alias("code"))


def distinct_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    return exams(spark, folder).select("patient_id").dropna().distinct()


def pad_patient_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct patient id as a zero-padded number of at least seven digits."""
    return distinct_patient_ids(spark, folder).select("patient_id", pad(F.col("patient_id")).alias("padded"))


def patient_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """The placeholder patient reference of each distinct patient id."""
    return distinct_patient_ids(spark, folder).select(
        "patient_id", placeholder(F.col("patient_id")).alias("placeholder"))


def derived_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Companion names of each export version: scan, GIF renditions and measurement file."""
    base = base_name(F.col("file_name"))
    return scan_exports(spark, folder).select(
        "path", "mtime", base.alias("base"),
        F.concat(base, F.lit(".tif")).alias("tif_name"), F.concat(base, F.lit(".gif")).alias("gif_name"),
        F.concat(base, F.lit("-cropped.gif")).alias("crop_name"), F.concat(base, F.lit(".fmes")).alias("payload_name"))


def encode_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Base64 text of every scan and export file version, on one line."""
    t = Tables(spark, folder)
    images = one_per_version(t.images).select(
        F.lit("image").alias("kind"), "path", "mtime", encode_base64(F.col("content")).alias("encoded"))
    exports = one_per_version(listed_exports(spark, folder)).select(
        F.lit("export").alias("kind"), "path", "mtime", encode_base64(F.col("content")).alias("encoded"))
    return images.unionByName(exports)


def compact_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export file versions with their bytes and the UTC day of their mtime."""
    return one_per_version(listed_exports(spark, folder)).select(
        "path", "mtime", utc_day(F.col("mtime")).alias("day"), "dir", "file_name", "content")


def find_duplicate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """For each export version, the path of the first earlier export with the same bytes."""
    return duplicate_of(listed_exports(spark, folder))


def late_studies(spark: SparkSession, folder: str, min_days: int = 7) -> DataFrame:
    """Exports arriving at least ``min_days`` after their study date."""
    return analytics.late_studies(exams(spark, folder), min_days)


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder: approximate median, 90th and 99th percentile of export arrival delay."""
    return analytics.approx_arrival_delay_quantiles(exams(spark, folder))


# Reference SQL (DuckDB) stating what each job returns, over the tables as views.

SCAN_EXPORTS_SQL = """
SELECT DISTINCT ON (path, mtime) path, mtime, dir, file_name, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM exports WHERE lower(file_name) LIKE '%.xml'
"""

SCAN_IMAGES_SQL = """
SELECT DISTINCT ON (path, mtime) path, mtime, dir, file_name, CAST(octet_length(content) AS BIGINT) AS size_bytes,
  hex(content[1:4]) IN ('49492A00', '4D4D002A') AS is_tiff
FROM images
"""

EYE_FROM_FILENAME_SQL = """
SELECT DISTINCT file_name,
  CASE WHEN file_name LIKE '%\\_OD\\_%' ESCAPE '\\' THEN 'R'
       WHEN file_name LIKE '%\\_OU\\_%' ESCAPE '\\' THEN 'B' ELSE 'L' END AS eye
FROM exports WHERE lower(file_name) LIKE '%.xml'
"""

DERIVED_FILE_NAMES_SQL = """
WITH v AS (
  SELECT DISTINCT ON (path, mtime) path, mtime,
    CASE WHEN strpos(file_name, '.') > 0 THEN regexp_replace(file_name, '\\.[^.]*$', '') ELSE file_name END AS base
  FROM exports WHERE lower(file_name) LIKE '%.xml')
SELECT path, mtime, base, base || '.tif' AS tif_name, base || '.gif' AS gif_name,
  base || '-cropped.gif' AS crop_name, base || '.fmes' AS payload_name
FROM v
"""

ENCODE_ATTACHMENTS_SQL = """
SELECT DISTINCT ON (kind, path, mtime) kind, path, mtime, encoded FROM (
  SELECT 'image' AS kind, path, mtime, base64(content) AS encoded FROM images
  UNION ALL
  SELECT 'export', path, mtime, base64(content) FROM exports WHERE lower(file_name) LIKE '%.xml')
"""

COMPACT_EXPORTS_SQL = """
SELECT DISTINCT ON (path, mtime) path, mtime, CAST(timezone('UTC', mtime) AS DATE) AS day, dir, file_name, content
FROM exports WHERE lower(file_name) LIKE '%.xml'
"""

FIND_DUPLICATE_EXPORTS_SQL = """
WITH v AS (SELECT DISTINCT ON (path, mtime) path, mtime, content FROM exports WHERE lower(file_name) LIKE '%.xml'),
ranked AS (
  SELECT path, mtime, content, first_value(path) OVER w AS first_path,
    row_number() OVER w AS rn
  FROM v WHERE octet_length(content) > 0
  WINDOW w AS (PARTITION BY content ORDER BY mtime, path))
SELECT v.path, v.mtime, CASE WHEN r.rn > 1 THEN r.first_path END AS duplicate_of
FROM v LEFT JOIN ranked r ON r.path = v.path AND r.mtime = v.mtime
"""
