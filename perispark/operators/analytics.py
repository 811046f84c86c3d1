"""Reporting queries over routed exams: intake, reject reasons, exam mix and delays.

Every query here is a grouped aggregate; Spark combines partial aggregates in
each task before the shuffle, so a folder or patient holding a large share of
the exams costs one partial row per task, not one row per exam.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perispark.functions.text import utc_day, whole_seconds_between
from perispark.operators.audit import describe_codes
from perispark.operators.route import ARCHIVE, ERROR, ROUTES

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def intake_summary(routed: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Exams per route and error code (code null for exams without errors)."""
    rows = routed.select("route", F.explode_outer("errors").alias("code"))
    counted = rows.groupBy("route", "code").agg(F.count(F.lit(1)).alias("n_exams"))
    return describe_codes(counted, fault_codes).select("route", "code", "description", "n_exams")


def online_intake_summary(routed: DataFrame) -> DataFrame:
    """Exams and distinct non-empty patient ids per route; routes without exams give 0."""
    spark = routed.sparkSession
    counted = routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_exams"),
        F.count_distinct(F.when(F.col("patient_id") != F.lit(""), F.col("patient_id"))).alias("n_patients"))
    all_routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return (all_routes.join(counted, "route", "left")
            .select("route", F.coalesce("n_exams", F.lit(0)).cast("long").alias("n_exams"),
                    F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients")))


def site_daily_intake(routed: DataFrame) -> DataFrame:
    """Files received, accepted and rejected per folder and UTC day, with the reject rate."""
    out = (routed.groupBy("dir", utc_day(F.col("mtime")).alias("day"))
           .agg(F.count(F.lit(1)).alias("n_exams"),
                F.count(F.when(F.col("route") == ARCHIVE, 1)).alias("n_accepted"),
                F.count(F.when(F.col("route") == ERROR, 1)).alias("n_rejected")))
    return out.withColumn("reject_rate", F.col("n_rejected") / F.col("n_exams"))


def reject_reasons_by_site(routed: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Per folder and code: exams with the code, their share of the folder, and a rank."""
    # Every exam emits a marker row (code null) and one row per error code, so
    # one aggregation counts both the folder's exams and each code's exams.
    marked = routed.select("dir", F.explode(F.array_prepend(F.col("errors").cast("array<int>"),
                                                            F.lit(None).cast("int"))).alias("code"))
    counted = marked.groupBy("dir", "code").agg(F.count(F.lit(1)).alias("n_exams"))
    per_dir = Window.partitionBy("dir")
    with_total = counted.withColumn("_dir_exams", F.max(F.when(F.col("code").isNull(), F.col("n_exams")))
                                    .over(per_dir)).filter(F.col("code").isNotNull())
    rank = F.row_number().over(Window.partitionBy("dir").orderBy(F.desc("n_exams"), F.asc("code")))
    return (describe_codes(with_total, fault_codes)
            .select("dir", "code", "description", "n_exams",
                    (F.col("n_exams") / F.col("_dir_exams")).alias("share"), rank.alias("rank")))


def exam_mix_cube(accepted: DataFrame) -> DataFrame:
    """Accepted exams by dialect, pattern, strategy and eye, with every subtotal."""
    return (accepted.cube("dialect", "test_name", "test_type", "eye")
            .agg(F.grouping_id("dialect", "test_name", "test_type", "eye").cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).alias("n_exams"))
            .select("dialect", "test_name", "test_type", "eye", "grouping_id", "n_exams"))


def patient_exam_history(accepted: DataFrame) -> DataFrame:
    """Per patient: exam counts per eye and the studies in order.

    The list is built with a partially aggregated ``collect_list`` and sorted
    once per patient; the sort key carries path and mtime so the order is total.
    """
    study = F.struct(F.col("study_date").alias("_d"), F.col("study_time").alias("_t"),
                     F.col("path").alias("_p"), F.col("mtime").alias("_m"),
                     F.col("eye").alias("_e"), F.col("test_name").alias("_n"))
    grouped = accepted.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_exams"),
        F.count(F.when(F.col("eye") == "R", 1)).alias("n_right"),
        F.count(F.when(F.col("eye") == "L", 1)).alias("n_left"),
        F.count(F.when(F.col("eye") == "B", 1)).alias("n_both"),
        F.sort_array(F.collect_list(study)).alias("_s"))
    studies = F.transform("_s", lambda s: F.struct(s["_d"].alias("study_date"), s["_t"].alias("study_time"),
                                                   s["_e"].alias("eye"), s["_n"].alias("test_name")))
    return grouped.select("patient_id", "n_exams", "n_right", "n_left", "n_both",
                          F.element_at("_s", 1)["_d"].alias("first_study"),
                          F.element_at("_s", -1)["_d"].alias("last_study"),
                          studies.alias("studies"))


def image_arrival_lag(paired: DataFrame) -> DataFrame:
    """Per folder: paired scans, those that came after their export, and the largest lag."""
    lag = whole_seconds_between(F.col("mtime"), F.col("image_mtime"))
    return (paired.filter(F.col("has_image")).withColumn("_lag", lag)
            .groupBy("dir")
            .agg(F.count(F.lit(1)).alias("n_paired"), F.count(F.when(F.col("_lag") > 0, 1)).alias("n_late"),
                 F.max("_lag").alias("max_lag_s"))
            .withColumn("late_share", F.col("n_late") / F.col("n_paired")))


def valid_study_date(study_date: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` string that names a real day, else null."""
    return F.when(study_date.rlike(ISO_DATE), F.try_to_date(study_date, "yyyy-MM-dd"))


def study_instant(study_date: Column, study_time: Column) -> Column:
    """The UTC instant of a valid ``yyyy-MM-dd`` date and ``HH:mm:ss[.f]`` time, else null."""
    ok = study_date.rlike(ISO_DATE) & study_time.rlike(ISO_TIME)
    day = valid_study_date(study_date)
    hh = F.substring(study_time, 1, 2).cast("int")
    mm = F.substring(study_time, 4, 2).cast("int")
    ss = F.substring(study_time, 7, 2).cast("int")
    frac = F.coalesce(F.concat(F.lit("0"), F.regexp_extract(study_time, r"(\.[0-9]+)\z", 1)).try_cast("double"),
                      F.lit(0.0))
    valid = ok & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    seconds = F.unix_date(day).cast("double") * 86400.0 + hh * 3600 + mm * 60 + ss + frac
    return F.when(valid, seconds)


def approx_arrival_delay_quantiles(exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per folder: exact count and approximate 50th, 90th and 99th percentile of arrival delay.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a folder with a third of the exams costs no more memory than
    any other; ``accuracy`` 10,000 bounds the rank error at 1/10,000 of n.
    """
    delay = (F.unix_micros(F.col("mtime")).cast("double") / 1e6
             - study_instant(F.col("study_date"), F.col("study_time")))
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return (exams.withColumn("_delay", delay).filter(F.col("_delay").isNotNull())
            .groupBy("dir").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("dir", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def late_studies(exams: DataFrame, min_days: int = 7) -> DataFrame:
    """Exports that arrive at least ``min_days`` after their study date."""
    day = valid_study_date(F.col("study_date"))
    delay = F.datediff(utc_day(F.col("mtime")), day)
    return (exams.withColumn("delay_days", delay)
            .filter(day.isNotNull() & (F.col("delay_days") >= min_days))
            .select("path", "mtime", "dir", "patient_id", "study_date", F.col("delay_days").cast("int")))


def approx_distinct_patients(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Accepted exams and an estimate of distinct patients per folder and UTC day.

    HyperLogLog++ sketches merge across tasks; ``rsd`` 0.01 keeps the estimate
    well inside a 5% relative error.
    """
    return (accepted.groupBy("dir", utc_day(F.col("mtime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_exams"),
                 F.approx_count_distinct("patient_id", rsd).cast("double").alias("n_patients")))


def registry_lookup_health(feeds_with_facts: DataFrame) -> DataFrame:
    """Registry searches per UTC day and status, with empty, ambiguous and unreadable feeds."""
    ok = F.col("status") == 200
    return (feeds_with_facts.groupBy(utc_day(F.col("fetched_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_lookups"), F.count_distinct("identifier").alias("n_identifiers"),
                 F.count(F.when(ok & F.col("is_feed") & (F.col("entries") == 0), 1)).alias("n_empty"),
                 F.count(F.when(ok & F.col("is_feed") & (F.col("entries") >= 2), 1)).alias("n_multi"),
                 F.count(F.when(ok & ~F.col("is_feed"), 1)).alias("n_bad")))


def match_rate_by_site(routed_online: DataFrame) -> DataFrame:
    """Per folder and UTC day: exams that reached the registry, how many were known, and the rate.

    A folder whose devices write badly formed or unregistered identifiers shows
    a low rate long before its parked files pile up.
    """
    looked_up = routed_online.filter(F.col("known").isNotNull())
    return (looked_up.groupBy("dir", utc_day(F.col("mtime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_looked_up"), F.count(F.when(F.col("known"), 1)).alias("n_known"))
            .withColumn("match_rate", F.col("n_known") / F.col("n_looked_up")))


def delivery_lag(reports: DataFrame, comms: DataFrame) -> DataFrame:
    """Per UTC day of the report: reports delivered, and the median and largest wait until the first success.

    The first successful attempt per report is a partially aggregated ``min``;
    the median is an approximate percentile with a rank error below 0.01%.
    """
    first_ok = (comms.filter(F.col("return_code").between(200, 299)).groupBy("field_report_id")
                .agg(F.min("report_time").alias("_delivered")))
    waits = reports.select(F.col("id").alias("field_report_id"), "report_time").join(first_ok, "field_report_id")
    wait_s = whole_seconds_between(F.col("report_time"), F.col("_delivered"))
    return (waits.withColumn("_wait", wait_s).groupBy(utc_day(F.col("report_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_delivered"),
                 F.percentile_approx("_wait", 0.5, 10_000).cast("long").alias("median_wait_s"),
                 F.max("_wait").alias("max_wait_s")))
