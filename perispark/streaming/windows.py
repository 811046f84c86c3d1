"""Event-time streaming: hourly intake windows, listing de-duplication and the registry table.

Windows are emitted in append mode, once and final, after the watermark
passes their end.  Windows still open when the input ends are read from the
query's checkpointed state with the state data source, so the complete result
is available without waiting for later data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.operators.registry import answer_facts
from perispark.streaming import ledger

WINDOW_SCHEMA = "dir string, window_start timestamp, n_exams bigint, n_rejected bigint"
REGISTRY_SCHEMA = "identifier string, fetched_at timestamp, status int, known boolean, registry_id string, entries int"


def intake_window_counts(routed: DataFrame, size: str = "1 hour") -> DataFrame:
    """Streaming counts of exams and rejects per folder and event-time window.

    The watermark on ``mtime`` belongs on the source, so that it also bounds the
    keys remembered for dropping repeated listings.
    """
    rejected = (F.col("route") == "error").cast("long")
    return (routed.groupBy("dir", F.window("mtime", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_exams"), F.sum(rejected).alias("n_rejected")))


def run_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 second"):
    """Write a stream to a Parquet sink in append mode; the file sink's log makes it exactly-once."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def final_windows(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Emitted windows plus those still held in state: the complete result once input has ended."""
    try:
        emitted = spark.read.parquet(sink).select("dir", F.col("w.start").alias("window_start"), "n_exams",
                                                  "n_rejected")
        state = spark.read.format("statestore").load(checkpoint)
    except AnalysisException:
        # No input arrived, so no window was emitted or kept.
        return spark.createDataFrame([], WINDOW_SCHEMA)
    key_fields = state.schema["key"].dataType.fieldNames()
    value_fields = state.schema["value"].dataType.fieldNames()
    pending = state.select(F.col("key")[key_fields[0]].alias("dir"),
                           F.col("key")[key_fields[1]]["start"].alias("window_start"),
                           F.col("value")[value_fields[0]].cast("long").alias("n_exams"),
                           F.coalesce(F.col("value")[value_fields[1]], F.lit(0)).cast("long").alias("n_rejected"))
    return emitted.unionByName(pending)


def registry_merge(store: str):
    """A ``foreachBatch`` function merging each batch's search responses into the registry table.

    Each batch writes its newest response per identifier under its own
    ``batch_id``; the table's answer for an identifier is the response with the
    latest ``fetched_at`` over all batches.  Replayed batches overwrite their
    own output and out-of-order responses never replace newer ones.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.groupBy("identifier")
                  .agg(F.max(F.struct("fetched_at", "status", "body")).alias("r"))
                  .select("identifier", "r.fetched_at", "r.status", "r.body"))
        ledger.write_batch(newest, store, "responses", batch_id)

    return merge


def registry_table(spark: SparkSession, store: str) -> DataFrame:
    """The merged registry: one parsed answer per identifier, the latest response winning."""
    try:
        raw = spark.read.parquet(f"{store.rstrip('/')}/responses").drop("batch_id", "seq")
    except AnalysisException:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    newest = (raw.groupBy("identifier").agg(F.max(F.struct("fetched_at", "status", "body")).alias("r"))
              .select("identifier", "r.fetched_at", "r.status", "r.body"))
    return answer_facts(newest).select("identifier", "fetched_at", "status", "known", "registry_id", "entries")
