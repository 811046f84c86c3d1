"""Partitioning and join helpers that keep hot keys, small inputs and lookup tables cheap.

Exports are skewed: one clinic folder holds a third of the files and one
demonstration patient a tenth of the exams.  A plain sort-merge join sends every
row of a hot key to one task.  ``salted_lookup`` spreads such a key over
``n_salt`` tasks by giving each left row a salt derived from its own columns and
copying the (at most one per key) right row to every salt.  ``bounded_broadcast``
broadcasts a lookup table only after its row count is checked against a limit,
and otherwise leaves the join strategy to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a lookup table is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000

# Number of tasks a single hot key is spread over.
DEFAULT_SALTS = 16


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def copy_per_salt(df: DataFrame, n_salt: int = DEFAULT_SALTS) -> DataFrame:
    """``df`` once for each value of a new column ``_salt``, to be joined by shuffling both sides.

    Spark estimates the size of the copies as that of one, and would otherwise collect
    and broadcast a table that no longer fits the driver's memory.
    """
    copies = df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salt - 1))))
    return copies.hint("merge") if n_salt > 1 else copies


def salted_lookup(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                  salt_from: list[str], how: str = "left", n_salt: int = DEFAULT_SALTS) -> DataFrame:
    """Equi-join ``left`` to a ``right`` side holding at most one row per key.

    Each left row gets a salt from a hash of ``salt_from`` (columns that vary
    within a key, such as the file path); each right row is copied once per
    salt.  A key that holds a large share of ``left`` then lands in ``n_salt``
    tasks instead of one, while the right side grows only ``n_salt`` times.
    The salt columns are dropped from the result.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(n_salt)).cast("int"))
    salted_right = copy_per_salt(right, n_salt)
    cond = [salted_left[lk] == salted_right[rk] for lk, rk in zip(left_keys, right_keys)]
    cond.append(salted_left["_salt"] == salted_right["_salt"])
    return salted_left.join(salted_right, cond, how).drop(salted_left["_salt"]).drop(salted_right["_salt"])


def checked_lookup(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                   salt_from: list[str], how: str = "left") -> DataFrame:
    """:func:`salted_lookup` that leaves ``left`` in place while ``right`` is small enough to broadcast.

    ``right`` is counted up to the limit first, so give a stored one.
    """
    small = right.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    return salted_lookup(left, F.broadcast(right) if small else right, left_keys, right_keys, salt_from, how,
                         1 if small else DEFAULT_SALTS)


def spread_for_tasks(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's task slots when its scan gives fewer splits.

    Parsing and image decoding run in Python, one task per partition.  A large
    input already arrives in many file splits and is left as it is, so its bytes
    are never shuffled; only an input smaller than one split per slot, where the
    shuffle is cheap, is redistributed so that every slot gets work.  A
    streaming DataFrame is returned unchanged; its micro-batches are spread
    when they are processed as static DataFrames.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
