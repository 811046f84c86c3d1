"""Reporting jobs: exact counts, and approximate sketches within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from perispark.jobs import intake, routing
from perispark.jobs.common import accepted, exams
from perispark.operators.analytics import study_instant


def test_approx_distinct_patients_within_five_percent(spark, medium):
    got = {(r["dir"], r["day"]): r for r in routing.approx_distinct_patients(spark, medium).collect()}
    exact = (accepted(spark, medium).groupBy("dir", F.to_date("mtime").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("d")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["dir"], r["day"])]
        assert g["n_exams"] == r["n"] and abs(g["n_patients"] - r["d"]) <= 0.05 * r["d"]


def test_delay_quantiles_within_one_percent_of_rank(spark, medium):
    got = {r["dir"]: r for r in intake.approx_arrival_delay_quantiles(spark, medium).collect()}
    delay = F.unix_micros("mtime") / 1e6 - study_instant(F.col("study_date"), F.col("study_time"))
    rows = exams(spark, medium).select("dir", delay.alias("d")).dropna().collect()
    by_dir = {}
    for r in rows:
        by_dir.setdefault(r["dir"], []).append(r["d"])
    assert set(got) == set(by_dir)
    for d, values in by_dir.items():
        values.sort()
        n = len(values)
        assert got[d]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[d][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (d, q)


def test_study_instant_rejects_bad_forms(spark):
    rows = [("2025-03-01", "10:00:00", 1740823200.0), ("2025-03-01", "10:00:00.5", 1740823200.5),
            ("2025-02-30", "10:00:00", None), ("01/03/2025", "10:00:00", None), ("2025-03-01", "25:00:00", None),
            ("2025-03-01", "", None), ("2025-3-1", "10:00:00", None)]
    df = spark.createDataFrame(rows, "d string, t string, want double")
    for r in df.select(study_instant(F.col("d"), F.col("t")).alias("got"), "want").collect():
        assert (r["got"] is None and r["want"] is None) or math.isclose(r["got"], r["want"])


def test_intake_summary_totals(spark, medium):
    summary = routing.intake_summary(spark, medium).collect()
    routed = routing.offline_ingest(spark, medium)
    n_exams = routed.count()
    clean = sum(r["n_exams"] for r in summary if r["code"] is None)
    rejected = routed.filter(F.size("errors") > 0).count()
    assert clean + rejected == n_exams


def test_exam_mix_cube_grand_total(spark, medium):
    cube = routing.exam_mix_cube(spark, medium)
    total = cube.filter(F.col("grouping_id") == 15).collect()
    assert len(total) == 1 and total[0]["n_exams"] == accepted(spark, medium).count()
    assert cube.select("grouping_id").distinct().count() == 16


def test_online_summary_covers_every_exam_once(spark, medium):
    from perispark.jobs import registry

    summary = {r["route"]: r for r in registry.online_intake_summary(spark, medium).collect()}
    assert set(summary) == {"archive", "outgoing", "error"}
    assert sum(r["n_exams"] for r in summary.values()) == registry.online_ingest(spark, medium).count()
    assert all(r["n_patients"] <= r["n_exams"] for r in summary.values())
