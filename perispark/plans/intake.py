"""The offline and online ingestion plans as DataFrame transformations.

``paired_exams`` is the common trunk: parse every export once, validate it and
pair it with its scan image.  Each plan then adds its own routing.  Nothing here
writes; the sinks live in :mod:`perispark.plans.store`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import pad_patient_id, patient_placeholder, utc_timestamp, with_extension
from perispark.operators.extract import extract_exams, probe_exports
from perispark.operators.pair import add_code, latest_images, pair_images
from perispark.operators.registry import answer_at, answer_intervals, match_registry
from perispark.operators.route import ARCHIVE, ERROR, OUTGOING, blocking

# Default processing time: after every export, scan and registry answer of the
# sample month, so that a run sees all of them.
DEFAULT_AS_OF = "2025-04-01 00:00:00"


def as_timestamp(as_of) -> Column:
    """The processing time as a timestamp; strings and naive datetimes are UTC."""
    return utc_timestamp(as_of)


def paired_exams(exports: DataFrame, images: DataFrame,
                 id_pattern: str = codes.DEFAULT_ID_PATTERN) -> DataFrame:
    """Every export version as one validated exam row, paired with its scan image."""
    exams = extract_exams(probe_exports(exports), id_pattern)
    return pair_images(exams, latest_images(images))


def offline_routes(paired: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Offline run: any error quarantines; accepted exams get a payload name and placeholder."""
    archived = F.size("errors") == 0
    return paired.select(
        "*",
        as_timestamp(as_of).alias("report_time"),
        F.when(archived, F.lit(ARCHIVE)).otherwise(F.lit(ERROR)).alias("route"),
        F.when(archived, with_extension(F.col("file_reference"), ".fmes")).alias("payload_name"),
        F.when(archived, patient_placeholder(F.col("patient_id"))).alias("placeholder"),
    )


def online_routes(paired: DataFrame, registry: DataFrame, as_of=DEFAULT_AS_OF, checked: DataFrame | None = None) -> DataFrame:
    """Online run: match patients, then route; parked exams carry code 13.

    Rows stopped by a blocking error (malformed, unknown dialect, no image) are
    never looked up, so their ``known`` is null.  ``lookup_status`` is the HTTP
    status of the registry answer used, null when there was none.  ``checked`` may hold
    a further code per exam, as the demographic check gives, which also stops an exam.
    """
    if checked is not None:
        given = checked.where("code IS NOT NULL").select("path", "mtime", F.col("code").alias("_code"))
        paired = paired.join(given, ["path", "mtime"], "left").withColumn(
            "errors", F.when(F.col("_code").isNull(), F.col("errors")).otherwise(
                F.array_sort(F.array_distinct(F.array_append("errors", F.col("_code")))))).drop("_code")
    joined = match_registry(paired, registry)
    looked_up = F.col("has_image")
    known = F.when(looked_up, F.coalesce(F.col("_known"), F.lit(False)))
    route = (F.when(blocking(F.col("errors")), F.lit(ERROR))
             .when(~known, F.lit(OUTGOING))
             .when(F.size("errors") > 0, F.lit(ERROR))
             .otherwise(F.lit(ARCHIVE)))
    return (joined
            .withColumn("known", known)
            .withColumn("lookup_status", F.when(looked_up, F.col("_status")))
            .withColumn("route", route)
            .withColumn("errors", F.when(F.col("route") == F.lit(OUTGOING),
                                         add_code(F.col("errors"), codes.PATIENT_UNKNOWN))
                        .otherwise(F.col("errors")))
            .withColumn("registry_id", F.when(F.col("known"), pad_patient_id(F.col("_rid"))))
            .withColumn("report_time", as_timestamp(as_of))
            .drop("_known", "_rid", "_status"))


def routes_at_arrival(paired: DataFrame, feeds: DataFrame) -> DataFrame:
    """Online routing where each exam's registry answer is the one valid at its own mtime.

    This is the event-time view of a continuous run: the registry is never read
    ahead of the export.  Keeps ``_next_known_at`` and ``_next_known_id``, the
    time the registry first knows a parked exam's patient and its id then.
    """
    looked = answer_at(paired, answer_intervals(feeds), "patient_id", "mtime", ["path", "mtime"])
    known = F.when(F.col("has_image"), F.coalesce(F.col("_known"), F.lit(False)))
    route = (F.when(blocking(F.col("errors")), F.lit(ERROR))
             .when(~known, F.lit(OUTGOING))
             .when(F.size("errors") > 0, F.lit(ERROR))
             .otherwise(F.lit(ARCHIVE)))
    return (looked.withColumn("known", known).withColumn("route", route)
            .withColumn("errors", F.when(F.col("route") == OUTGOING, add_code(F.col("errors"), codes.PATIENT_UNKNOWN))
                        .otherwise(F.col("errors")))
            .withColumn("registry_id", F.when(F.col("known"), pad_patient_id(F.col("_rid")))))
