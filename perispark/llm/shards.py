"""Balanced shards: documents in one global order, cut where the running byte total meets equal targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perispark.session import cut_lineage


def shard_by_bytes(documents: DataFrame, n_shards: int = 8, whole_share: float = 0.02) -> DataFrame:
    """Put every document into one of ``n_shards`` contiguous shards of nearly equal size.

    Documents are ordered by a checksum of their text, so copies are neighbours and
    each shard is a mix of the corpus.  Each range partition's byte total gives the
    offset of the next, and a document's shard follows from the bytes before it.
    Copies that together hold at most ``whole_share`` of a shard stay in one shard;
    larger groups are cut like any other rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one; a null text has no bytes),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (place within the shard, from 0) and
    ``grown_shard``, which is null because adding a shard moves the cuts.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # The partition number is only stable once the rows are stored.
    rows = cut_lineage(rows.repartitionByRange("text_crc32", "doc_id").withColumn("part", F.spark_partition_id()))

    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(everything).alias("total"))

    in_order = Window.partitionBy("part").orderBy("text_crc32", "doc_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range partition: the broadcast is bounded by the number of partitions.
    placed = cut_lineage(rows.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32", "total", (F.col("rows_before") + F.row_number().over(in_order) - 1).alias("place"),
        (F.col("bytes_before") + F.sum("size").over(so_far) - F.col("size")).alias("start")))

    # The first document of each shard, then of its copies where they are few: at most n_shards rows each.
    shard = F.least(F.lit(n_shards - 1), F.floor(F.col("start") * n_shards / F.col("total"))).cast("int")
    cuts = placed.groupBy(shard.alias("shard")).agg(F.min(F.struct("text_crc32", "doc_id")).alias("first"),
                                                    F.first("total").alias("total")).collect()
    copies = dict(placed.where(F.col("text_crc32").isin([c["first"].text_crc32 for c in cuts]))
                  .groupBy("text_crc32").agg(F.sum("size")).collect()) if cuts else {}
    shard = F.lit(0)
    for cut in sorted(cuts):
        crc, doc_id = cut["first"]
        few = copies[crc] * n_shards <= cut.total * whole_share
        after = (F.col("text_crc32") > crc) | ((F.col("text_crc32") == crc) & (F.lit(few) | (F.col("doc_id") >= doc_id)))
        shard = F.when(after, cut.shard).otherwise(shard)
    placed = placed.withColumn("shard", shard.cast("int"))

    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents below ``path``, one folder per shard, in slot order within each file."""
    placed = documents.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
