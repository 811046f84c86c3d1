"""Pairing exams with the scan images that lie beside them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perispark.functions import codes
from perispark.functions.text import is_blank, with_extension
from perispark.functions.tiff import is_complete_tiff
from perispark.operators.extract import CZM, HFA
from perispark.operators.joins import spread_for_tasks


@F.pandas_udf(T.BooleanType())
def tiff_decodable(content: pd.Series) -> pd.Series:
    """True when the bytes are a complete baseline TIFF that decodes."""
    return content.map(is_complete_tiff).astype(bool)


def add_code(errors: Column, code: int) -> Column:
    """``errors`` with ``code`` added, kept ascending and distinct."""
    return F.array_sort(F.array_distinct(F.array_append(errors, F.lit(code))))


def latest_images(images: DataFrame, spread: bool = True) -> DataFrame:
    """Per ``(dir, file_name)`` the latest listed image and whether it decodes.

    The decode check runs in the map stage next to the bytes, and the reduction
    is a partially aggregated ``max`` over a small struct, so repeated listings
    collapse before the shuffle and no pixels cross the network.  Rows that a shuffle
    has dealt out already need no ``spread``.
    """
    checked = (spread_for_tasks(images) if spread else images).select(
        "dir", "file_name", "mtime", "path", tiff_decodable.asNondeterministic()(F.col("content")).alias("decodable"))
    return (checked.groupBy("dir", "file_name")
            .agg(F.max(F.struct("mtime", "path", "decodable")).alias("img"))
            .select("dir", "file_name", F.col("img.mtime").alias("image_mtime"),
                    F.col("img.path").alias("image_path"), F.col("img.decodable").alias("image_ok")))


def latest_paths(images: DataFrame) -> DataFrame:
    """Per ``(dir, file_name)`` the path of the latest listed file, from metadata only.

    Only names and mtimes are read, so the scan skips the file bytes.
    """
    return (images.groupBy("dir", "file_name")
            .agg(F.max(F.struct("mtime", "path")).alias("_l"))
            .select("dir", "file_name", F.col("_l.path").alias("image_path")))


def pair_images(exams: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the image each exam's ``file_reference`` names in its own folder.

    ``latest`` comes from :func:`latest_images`.  The key is the exact
    ``(dir, file_name)`` pair, so a reference carrying a path never resolves
    outside the listing.  ``has_image`` needs a decodable file; otherwise code 12
    joins the exam's errors.  Unreadable and unknown-dialect exports keep their
    errors and get ``has_image`` false.  Adds ``image_path``, ``image_mtime``
    and ``has_image``.
    """
    img = latest.select(F.col("dir").alias("_img_dir"), F.col("file_name").alias("_img_name"),
                        "image_path", "image_mtime", "image_ok")
    known = F.col("dialect").isin(CZM, HFA)
    eligible = known & ~is_blank(F.col("file_reference"))
    joined = exams.join(
        img,
        (exams["dir"] == img["_img_dir"]) & (exams["file_reference"] == img["_img_name"]) & eligible,
        "left")
    has_image = known & F.coalesce(F.col("image_ok"), F.lit(False))
    return (joined
            .withColumn("has_image", has_image)
            .withColumn("errors", F.when(known & ~has_image, add_code(F.col("errors"), codes.MISSING_IMAGE))
                        .otherwise(F.col("errors")))
            .drop("_img_dir", "_img_name", "image_ok"))


def sibling_candidates(paired: DataFrame) -> DataFrame:
    """Rejects without a paired image: malformed exports and those missing their image."""
    return paired.filter(
        (F.array_contains("errors", codes.MALFORMED_XML) | F.array_contains("errors", codes.MISSING_IMAGE))
        & F.col("image_path").isNull())


def pair_sibling_images(paired: DataFrame, latest: DataFrame) -> DataFrame:
    """For rejects without an image, the ``<export base>.tif`` lying in the same folder.

    ``latest`` comes from :func:`latest_paths`.  The sibling name is matched
    case-sensitively, so a ``.TIF`` scan is not a sibling.
    """
    rejects = sibling_candidates(paired).select(
        "path", "mtime", "dir", with_extension(F.col("file_name"), ".tif").alias("sibling_name"))
    img = latest.select(F.col("dir").alias("_d"), F.col("file_name").alias("_n"),
                        F.col("image_path").alias("sibling_path"))
    return (rejects.join(img, (rejects["dir"] == img["_d"]) & (rejects["sibling_name"] == img["_n"]), "left")
            .select("path", "mtime", "sibling_name", "sibling_path"))
