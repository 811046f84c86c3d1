"""Shared row handling: narrow Arrow passes, stable document folds and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Apply one Arrow batch function to every partition of ``df``.

    ``make`` runs once per task and returns the batch function, so that caches
    live as long as the task; the function returns one array per output column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(handle(batch))
    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The column's texts one by one, null as the empty text."""
    return (value.as_py() or "" for value in column)


def held_out(doc_id) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def sample_place(key: str) -> Column:
    """A place from 0 to 1 by the hash of ``key``, fine enough for samples of any table; a share's sample lies below it."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows chosen by a hash of ``key``; all rows when there are fewer.

    The choice depends only on the keys and the row count, so a repeated task
    or a rerun sees the same sample.
    """
    total = rows.select(key).count()
    return rows if total <= limit else rows.where(sample_place(key) < limit / total)


def sample_per_value(rows: DataFrame, key: str, column: str, limit: int, least: int = 20) -> DataFrame:
    """About ``limit`` rows in equal shares for the values of ``column``; a value with fewer rows gives them all.

    A share is ``least`` rows or more, so that with many values none goes missing.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n")).collect()
    share = max(limit // max(len(counts), 1), least)
    name = free_name(rows, "part")
    parts = rows.sparkSession.createDataFrame([(r[column], min(1.0, share / r.n)) for r in counts], f"{column} string, {name} double")
    return rows.join(F.broadcast(parts), column).where(sample_place(key) < F.col(name)).select(*rows.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
