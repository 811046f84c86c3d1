"""One row per listed file version, without moving file bytes to find it.

Listings repeat whole rows, and a row may hold megabytes.  Which copy to keep is decided by
where each row is stored, its Parquet file and place in it, from a scan that reads names and
times only.  The short list of rows to take, or to leave out, then meets the scan of the bytes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.operators.joins import bounded_broadcast

KEY = ["path", "mtime"]
PLACE = ["_stored_in", "_stored_at"]


def _located(listing: DataFrame) -> DataFrame | None:
    """The listing with each row's file and place in it; None where it does not come straight from Parquet files."""
    try:
        return listing.withColumns({PLACE[0]: F.col("_metadata.file_path"), PLACE[1]: F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def one_per_version(listing: DataFrame, wanted: DataFrame | None = None, spread: bool = False) -> DataFrame:
    """The listing without copies of a ``(path, mtime)``; with ``wanted`` keys, only those versions.

    File bytes stay in their scan tasks as long as the list of rows fits a checked broadcast:
    the copies to leave out, or the wanted versions.  Ask for ``spread`` before work in
    Python: the kept rows of an input with fewer splits than task slots are then dealt out.
    """
    slots = listing.sparkSession.sparkContext.defaultParallelism
    few = spread and listing.rdd.getNumPartitions() < slots
    kept = _kept_rows(listing, wanted)
    return kept.repartition(slots) if few else kept


def _kept_rows(listing: DataFrame, wanted: DataFrame | None) -> DataFrame:
    rows = _located(listing)
    if rows is None:
        unique = listing.dropDuplicates(KEY)
        return unique if wanted is None else unique.join(wanted.select(*KEY).distinct(), KEY, "left_semi")
    names = rows.select(*KEY, F.struct(*PLACE).alias("_place"))
    if wanted is not None:
        names = names.join(wanted.select(*KEY).distinct(), KEY, "left_semi")
    first = names.groupBy(*KEY).agg(F.min("_place").alias("_first"), F.count("*").alias("_copies"))
    if wanted is not None:
        taken = bounded_broadcast(first.select("_first.*"))
        return rows.join(taken, PLACE, "left_semi").drop(*PLACE)
    repeated = first.where("_copies > 1")
    copies = names.join(repeated, KEY).where("_place <> _first").select("_place.*")
    return rows.join(bounded_broadcast(copies), PLACE, "left_anti").drop(*PLACE)
