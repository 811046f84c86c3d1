"""Shared inputs of the jobs: the tables of a folder and the common exam plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.operators.extract import export_files, extract_exams, probe_exports
from perispark.operators.pair import latest_images, pair_images
from perispark.operators.registry import check_demographics, patient_registry
from perispark.plans.intake import DEFAULT_AS_OF, offline_routes, online_routes
from perispark.session import cut_lineage
from perispark.sources.tables import Tables

__all__ = ["DEFAULT_AS_OF", "Tables", "probed", "exams", "paired", "offline", "online", "registry",
           "listed_exports"]


def listed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows (``.xml`` in any case) of the folder's listing, copies included."""
    return export_files(Tables(spark, folder).exports)


def probed(spark: SparkSession, folder: str) -> DataFrame:
    return probe_exports(Tables(spark, folder).exports)


def exams(spark: SparkSession, folder: str) -> DataFrame:
    return extract_exams(probed(spark, folder))


def paired(spark: SparkSession, folder: str, id_pattern: str = codes.DEFAULT_ID_PATTERN) -> DataFrame:
    t = Tables(spark, folder)
    return pair_images(extract_exams(probed(spark, folder), id_pattern), latest_images(t.images))


def offline(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, id_pattern: str = codes.DEFAULT_ID_PATTERN) -> DataFrame:
    return offline_routes(paired(spark, folder, id_pattern), as_of)


def registry(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, with_body: bool = False) -> DataFrame:
    return patient_registry(Tables(spark, folder).patient_feeds, as_of, with_body=with_body)


def online(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, id_pattern: str = codes.DEFAULT_ID_PATTERN,
           demographics: bool = False) -> DataFrame:
    """The online run's routing; with ``demographics``, exams that disagree with the registry's record go to error."""
    found = paired(spark, folder, id_pattern)
    if not demographics:
        return online_routes(found, registry(spark, folder, as_of), as_of)
    found, answers = cut_lineage(found), cut_lineage(registry(spark, folder, as_of, with_body=True))
    return online_routes(found, answers, as_of, check_demographics(found, answers))


def accepted(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return offline(spark, folder, as_of).filter(F.col("route") == "archive")
