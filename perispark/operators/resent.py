"""Exports whose content was delivered before, under this or any other name.

Content is compared by digest, computed next to the bytes.  What was delivered is kept in an
index of one narrow row per file version, so a file is recognised after its original has gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.operators.joins import salted_lookup

INDEX = ["digest", "path", "mtime", "delivered_at"]


def digested(exports: DataFrame) -> DataFrame:
    """``path, mtime, dir, digest`` of every version; empty files have no digest and repeat nothing."""
    digest = F.when(F.length("content") > 0, F.sha2(F.col("content"), 256))
    return exports.select("path", "mtime", "dir", digest.alias("digest")).dropDuplicates(["path", "mtime"])


def delivered_index(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The versions that the receiver accepted, with the time of the first success."""
    accepted = (deliveries.where(F.col("return_code").between(200, 299))
                .groupBy("path", "mtime").agg(F.min("sent_at").alias("delivered_at")))
    return versions.where("digest IS NOT NULL").join(accepted, ["path", "mtime"]).select(*INDEX)


def resent_exports(versions: DataFrame, index: DataFrame) -> DataFrame:
    """Versions equal to another one delivered before they arrived, with the first such original.

    A digest's first delivery is the original of all its later versions.  Only where a file was
    delivered before its own time, as clocks go wrong, can the first be a copy of the second.
    One content may be shared by a third of all files, so the lookup is salted.
    """
    place = F.struct("delivered_at", "path", "mtime")
    first = index.groupBy("digest").agg(F.min(place).alias("original"))
    early = first.where("original.delivered_at < original.mtime")
    second = (index.join(early, "digest").where((F.col("path") != F.col("original.path")) | (F.col("mtime") != F.col("original.mtime")))
              .groupBy("digest").agg(F.min(place).alias("other")))
    known = first.join(second, "digest", "left").select(F.col("digest").alias("_digest"), "original", "other")
    met = salted_lookup(versions.where("digest IS NOT NULL"), known, ["digest"], ["_digest"], ["path", "mtime"], "inner")
    itself = (F.col("path") == F.col("original.path")) & (F.col("mtime") == F.col("original.mtime"))
    return met.withColumn("o", F.when(itself, F.col("other")).otherwise(F.col("original"))).where("o.delivered_at < mtime").select(
        "path", "mtime", "dir", F.col("o.path").alias("original_path"), F.col("o.mtime").alias("original_mtime"),
        F.col("o.delivered_at").alias("delivered_at"))
