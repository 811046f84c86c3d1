"""Loading the inbox listings, registry responses and audit tables from a folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
stay lazy so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORTS = "exports"
IMAGES = "images"
PATIENT_FEEDS = "patient_feeds"
FIELD_REPORT = "field_report"
FIELD_ERROR_REPORT = "field_error_report"
COMMS_LOG = "comms_log"
EXAM_DELIVERIES = "exam_deliveries"
PARKED_FILES = "parked_files"
DIRECTORIES = "directories"
FAULT_CODES = "fault_codes"
STORED_MESSAGES = "stored_messages"
PRINTOUTS = "printouts"

ALL_TABLES = (EXPORTS, IMAGES, PATIENT_FEEDS, FIELD_REPORT, FIELD_ERROR_REPORT,
              COMMS_LOG, EXAM_DELIVERIES, PARKED_FILES, DIRECTORIES, FAULT_CODES, STORED_MESSAGES, PRINTOUTS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_audit(spark: SparkSession, table: str, folder: str | None = None, jdbc_url: str | None = None,
               properties: dict | None = None, partition_column: str | None = None, lower_bound: int = 0,
               upper_bound: int = 0, num_partitions: int = 1) -> DataFrame:
    """One audit table, from a folder of Parquet tables or over JDBC.

    Over JDBC, ``partition_column`` with its bounds splits the read into
    ``num_partitions`` range queries so a large table is read in parallel;
    filters on the returned DataFrame are pushed into the database's queries.
    """
    if jdbc_url is None:
        if folder is None:
            raise ValueError("give a folder or a JDBC URL")
        return read_table(spark, folder, table)
    if partition_column:
        return spark.read.jdbc(jdbc_url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {})
    return spark.read.jdbc(jdbc_url, table, properties=properties or {})


def write_audit(df: DataFrame, table: str, jdbc_url: str, properties: dict | None = None,
                num_partitions: int | None = None) -> None:
    """Append rows to an audit table over JDBC, with at most ``num_partitions`` connections."""
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.mode("append").jdbc(jdbc_url, table, properties=properties or {})
