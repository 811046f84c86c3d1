"""Queries over the audit store: reports, error rows, delivery log and code lists.

Per-key "first" rows are taken with a partially aggregated ``min`` over a
struct that starts with the ordering columns, instead of a window: each task
reduces its own rows before the shuffle, so a file name recorded many times
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perispark.functions import codes
from perispark.functions.text import utc_day
from perispark.operators.joins import bounded_broadcast, salted_lookup

ERROR_KIND = "error"
RESOURCE_KIND = "resource"


def resource_types(spark: SparkSession) -> DataFrame:
    """The two resource types of the delivery log: 1 media, 2 diagnosticReport."""
    schema = T.StructType([T.StructField("code", T.IntegerType(), False),
                           T.StructField("description", T.StringType(), False)])
    return spark.createDataFrame(sorted(codes.RESOURCE_TYPES.items()), schema)


def code_tables(fault_codes: DataFrame) -> DataFrame:
    """Error codes as stored, plus the resource types, each tagged with its kind."""
    errors = fault_codes.select(F.lit(ERROR_KIND).alias("kind"), F.col("code").cast("int").alias("code"),
                                "description")
    resources = resource_types(fault_codes.sparkSession).select(
        F.lit(RESOURCE_KIND).alias("kind"), "code", "description")
    return errors.unionByName(resources)


def describe_codes(rows: DataFrame, fault_codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Attach each code's description; null for an unlisted code."""
    desc = bounded_broadcast(fault_codes.select(F.col("code").alias("_code"), "description"))
    return rows.join(desc, rows[code_col] == desc["_code"], "left").drop("_code")


def describe_errors(paired: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """One row per exam and error code, with the code's description."""
    rows = paired.select("path", "mtime", F.explode("errors").alias("code"))
    return describe_codes(rows, fault_codes).select("path", "mtime", "code", "description")


def error_counts(error_rows: DataFrame) -> DataFrame:
    """Per report with error rows: all rows, repeats included, and its code-13 rows."""
    return (error_rows.groupBy("field_report_id")
            .agg(F.count(F.lit(1)).alias("n_errors"),
                 F.count(F.when(F.col("field_error_id") == codes.PATIENT_UNKNOWN, 1)).alias("n_unknown")))


def code_usage(error_rows: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Rows and distinct reports per error code, including listed codes never used."""
    used = (error_rows.groupBy(F.col("field_error_id").alias("code"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("field_report_id").alias("n_reports")))
    listed = fault_codes.select(F.col("code").cast("int").alias("code"), "description")
    return (listed.join(used, "code", "full")
            .select("code", "description",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports")))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  count_as: str | None = None) -> DataFrame:
    """Top-1 row per key by ascending ``order``, keeping the ``carry`` columns.

    ``order`` should end with a unique column so that ties are broken
    deterministically.  With ``count_as`` the number of rows per key is added.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in carry])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_first")[c].alias(c) for c in carry]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def first_report_per_file(reports: DataFrame) -> DataFrame:
    """The earliest stored report of each file name (ties by smallest id) and how many there are."""
    return (first_per_key(reports, ["file_name"], ["report_time", "id"], ["id"], count_as="n_reports")
            .select("file_name", F.col("id").alias("field_report_id"), "n_reports"))


def report_history(reports: DataFrame, error_rows: DataFrame, comms: DataFrame) -> DataFrame:
    """Each report with its error codes and its delivery attempts nested in order.

    Children are aggregated per report before they meet the reports, so each
    side shuffles once on the report id and no child list is built twice.
    """
    errs = (error_rows.groupBy(F.col("field_report_id").alias("id"))
            .agg(F.sort_array(F.collect_list(F.col("field_error_id").cast("int"))).alias("_codes")))
    attempt = F.struct(F.col("report_time").alias("_t"), F.col("id").alias("_id"),
                       F.col("return_code").alias("_rc"), F.col("resource_type_id").alias("_rt"))
    dels = (comms.groupBy(F.col("field_report_id").alias("id"))
            .agg(F.sort_array(F.collect_list(attempt)).alias("_att")))
    joined = reports.select("id", "file_name", "patient_id").join(errs, "id", "left").join(dels, "id", "left")
    deliveries = F.transform(
        F.coalesce(F.col("_att"), F.array()),
        lambda a: F.struct(a["_t"].alias("report_time"), a["_rc"].cast("int").alias("return_code"),
                           a["_rt"].cast("int").alias("resource_type_id")))
    return joined.select(
        "id", "file_name", "patient_id",
        F.coalesce(F.col("_codes"), F.array().cast("array<int>")).alias("error_codes"),
        deliveries.alias("deliveries"),
        F.element_at(F.col("_att"), -1)["_rc"].cast("int").alias("last_return_code"))


def describe_deliveries(comms: DataFrame) -> DataFrame:
    """Each logged delivery attempt with its resource type name."""
    return comms.select("id", "field_report_id", "report_time", "return_code",
                        codes.resource_name(F.col("resource_type_id")).alias("resource_name"))


def delivery_outcomes_daily(comms: DataFrame) -> DataFrame:
    """Attempts and distinct reports per UTC day and HTTP status."""
    return (comms.groupBy(utc_day(F.col("report_time")).alias("day"), "return_code")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("field_report_id").alias("n_reports"))
            .select("day", "return_code", F.col("return_code").between(200, 299).alias("success"),
                    "n_attempts", "n_reports"))


def resolve_directory(dirs: DataFrame, directories: DataFrame) -> DataFrame:
    """Smallest registered id whose path equals the folder exactly; null when unregistered."""
    reg = bounded_broadcast(directories.groupBy(F.col("dir_path").alias("dir"))
                            .agg(F.min("id").alias("directory_id")))
    return dirs.join(reg, "dir", "left")


def register_directories(dirs: DataFrame, directories: DataFrame) -> DataFrame:
    """Folders not yet registered, compared exactly (a trailing slash is a different folder)."""
    known = directories.select(F.col("dir_path"))
    return dirs.select(F.col("dir").alias("dir_path")).distinct().join(known, "dir_path", "left_anti")


REPORT_COLUMNS = ["report_time", "parsed", "file_name", "file_reference", "study_date", "study_time",
                  "test_type", "test_name", "patient_id", "first_name", "last_name", "dob", "gender", "eye",
                  "directory_id"]


def version_id() -> Column:
    """A SHA-256 of ``path`` and ``mtime``, which names one version of a file."""
    return F.sha2(F.concat_ws("\u0000", F.col("path"), F.unix_micros("mtime").cast("string")), 256)


def report_rows(routed: DataFrame, directories: DataFrame) -> DataFrame:
    """The audit store's report row of each routed exam, with a stable content-derived id.

    ``report_id`` is a SHA-256 of the path and mtime, so it is unique per file
    version and identical when the same listing is processed again.
    """
    dirs = directories.groupBy(F.col("dir_path").alias("_dir")).agg(F.min("id").alias("directory_id"))
    joined = routed.join(bounded_broadcast(dirs), routed["dir"] == F.col("_dir"), "left").drop("_dir")
    return joined.select("*", version_id().alias("report_id"), F.lit(None).cast("string").alias("gender"))


# The stored report row: an id, the audit columns, and the file version it came from.
REPORT_FIELDS = ["report_id", *REPORT_COLUMNS, "path", "mtime"]


def error_rows(reports: DataFrame) -> DataFrame:
    """One stored error row per report and code."""
    return reports.select("report_id", F.explode("errors").alias("field_error_id")).distinct()


def duplicate_of(exports: DataFrame) -> DataFrame:
    """For each export version, the path of the first earlier version with identical bytes.

    Versions are ordered by mtime, then path; empty files are never duplicates.
    Content is reduced to a SHA-256 digest in the map stage, so file bytes never
    shuffle.  The first version per digest is a partially aggregated ``min``;
    joining it back is salted by path because one digest may be shared by a
    large share of the files.
    """
    versions = exports.select(
        "path", "mtime", F.when(F.length("content") > 0, F.sha2(F.col("content"), 256)).alias("digest")
    ).dropDuplicates(["path", "mtime"])
    first = (versions.filter(F.col("digest").isNotNull()).groupBy("digest")
             .agg(F.min(F.struct("mtime", "path")).alias("_first"))
             .select(F.col("digest").alias("_digest"), F.col("_first.mtime").alias("_fm"),
                     F.col("_first.path").alias("_fp")))
    joined = salted_lookup(versions, first, ["digest"], ["_digest"], ["path", "mtime"], "left")
    is_first = (F.col("_fm") == F.col("mtime")) & (F.col("_fp") == F.col("path"))
    return joined.select("path", "mtime", F.when(F.col("_fp").isNotNull() & ~is_first, F.col("_fp"))
                         .alias("duplicate_of"))
