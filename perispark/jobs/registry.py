"""Jobs of the online run: registry answers, patient matching, routing and the retry release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import pad_patient_id
from perispark.jobs.common import DEFAULT_AS_OF, Tables, online, paired, registry
from perispark.operators import analytics, extract
from perispark.operators import registry as reg
from perispark.operators.extract import CZM, HFA
from perispark.operators.route import OUTGOING
from perispark.plans.intake import online_routes, routes_at_arrival
from perispark.session import cut_lineage


def patient_registry(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One registry answer per searched identifier at ``as_of``."""
    return registry(spark, folder, as_of)


def patient_demographics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Identifier, family name, birth date and gender of each known patient."""
    return reg.patient_demographics(registry(spark, folder, as_of, with_body=True))


def match_patients(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each exam with an image resolved to a registry patient by its raw identifier."""
    return reg.match_patients(paired(spark, folder), registry(spark, folder, as_of)).select(
        "path", "mtime", "patient_id", "known", "registry_id")


def unknown_patients(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One code-13 row per exam whose patient the registry does not know."""
    return (match_patients(spark, folder, as_of).filter(~F.col("known"))
            .select("path", "mtime", F.lit(codes.PATIENT_UNKNOWN).alias("code")))


def route_online(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archive, outgoing or error for each export of the online run."""
    return online(spark, folder, as_of).select("path", "mtime", "known", "route")


def online_ingest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The online run's routing of every export version, with the matched registry id."""
    return online(spark, folder, as_of).select("path", "mtime", "route", "errors", "registry_id")


def online_intake_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exams and patients per route of the online run."""
    return analytics.online_intake_summary(online(spark, folder, as_of))


def check_demographics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Code 16 when the registry birth date differs, else 15 when the surname does."""
    return reg.check_demographics(paired(spark, folder), registry(spark, folder, as_of, with_body=True))


def preview_settings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, pattern: str = "[0-9]{7,10}",
                     demographics: bool = True) -> DataFrame:
    """Exams that another identifier pattern, or the demographic check, would treat differently in the online run.

    Both results come from one reading of the exports; nothing is stored, moved or sent.
    """
    now, answers = cut_lineage(paired(spark, folder)), cut_lineage(registry(spark, folder, as_of, with_body=True))
    then = extract.recheck_identifier(now, pattern)

    def result(exams: DataFrame, name: str, check: bool) -> DataFrame:
        routed = online_routes(exams, answers, as_of, reg.check_demographics(exams, answers) if check else None)
        return routed.select("path", "mtime", F.col("errors").alias(f"{name}_errors"), F.col("route").alias(f"{name}_route"))
    both = result(now, "old", False).join(result(then, "new", demographics), ["path", "mtime"])
    changed = (F.col("old_errors") != F.col("new_errors")) | (F.col("old_route") != F.col("new_route"))
    return both.where(changed).select("path", "mtime", "old_errors", "new_errors", "old_route", "new_route")


def registry_lookup_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily registry searches by status, with empty, ambiguous and unreadable feeds."""
    return analytics.registry_lookup_health(reg.answer_facts(Tables(spark, folder).patient_feeds))


def routed_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Online routing where each exam's registry answer is the one valid at its own mtime.

    This is the event-time view of a continuous run: the registry is never read
    ahead of the export.  Keeps the as-of lookup's ``_next_known_at`` and
    ``_next_known_id`` for the release time of parked exams.
    """
    return routes_at_arrival(paired(spark, folder), Tables(spark, folder).patient_feeds)


def late_patient_release(spark: SparkSession, folder: str) -> DataFrame:
    """Exams parked for an unknown patient, and when the registry first knows the patient."""
    parked = routed_at_arrival(spark, folder).filter(F.col("route") == OUTGOING)
    return parked.select("path", "mtime", "patient_id", F.col("_next_known_at").alias("released_at"),
                         pad_patient_id(F.col("_next_known_id")).alias("registry_id"))


def new_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw patient ids of exams that reach the registry lookup."""
    p = paired(spark, folder)
    return (p.filter(F.col("has_image") & F.col("dialect").isin(CZM, HFA))
            .select(F.col("patient_id").alias("identifier")).distinct())


def match_rate_by_site(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of looked-up exams whose patient the registry knows, per clinic folder and day."""
    return analytics.match_rate_by_site(online(spark, folder, as_of))
