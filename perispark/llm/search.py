"""Exact search for the largest inner products.

Candidates are met by descending length in a basis that puts most of every inner
product into the first few components.  For a block of queries, the product over
those first components plus the lengths of what is left bounds the full score
(Cauchy-Schwarz); only candidates whose bound reaches a query's current k-th best
score are scored in full, and once a candidate is too short for every query, so
are all that follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perispark.llm.rows import map_rows
from perispark.session import cut_lineage

SCALE = 1024
# Components of the rotated vectors that are multiplied first.
HEAD = 16
# Rows per block of queries and of candidates, and candidates met at a time.
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 1024, 8192, 1024


def whole_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id`` and ``v``, each component times ``SCALE`` rounded down; vectors with null or non-finite parts are left out."""
    part = lambda x: x.cast("double")
    valid = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(part(x)) & (F.abs(part(x)) < float("inf")))
    return vectors.where(F.col(column).isNotNull()).where(valid).select(
        F.col(id_column).alias("id"), F.transform(column, lambda x: F.floor(part(x) * SCALE).cast("double")).alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter lists are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows, flat = np.zeros((len(sizes), width)), column.flatten().to_numpy()
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return rows


def principal_basis(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, largest first, from their summed outer products."""
    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            found = matrix(batch["v"], width)
            return {"at": pa.array(np.arange(width * width)), "x": pa.array((found.T @ found).ravel())}
        return handle
    sums = map_rows(rows.select("v"), make, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros(width * width)
    gram[[r["at"] for r in sums]] = [r["x"] for r in sums]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, basis: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` largest products in one block; ties go to smaller ids."""
    length = np.linalg.norm(rows, axis=1)
    order = np.argsort(-length, kind="stable")
    ids, rows, length = ids[order], rows[order], length[order]
    head, turned, asked = min(HEAD, rows.shape[1]), rows @ basis, queries @ basis
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked[:, head:], axis=1)
    asked_length = np.linalg.norm(queries, axis=1)
    scores, places = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, np.int64)
    for at in range(0, len(rows), STEP):
        low = scores.min(axis=1)
        # Bounds are rounded, scores are whole numbers: half a unit keeps every tie.
        awake = np.flatnonzero(asked_length * length[at] >= low - 0.5)
        if not len(awake):
            break
        part = slice(at, at + STEP)
        bound = asked[awake, :head] @ turned[part, :head].T + np.outer(asked_rest[awake], rest[part])
        bound[query_ids[awake][:, None] == ids[part]] = -np.inf
        one, two = np.nonzero((bound >= low[awake][:, None] - 0.5) & (bound > -np.inf))
        full = np.einsum("ij,ij->i", queries[awake[one]], rows[at + two])
        cuts = np.flatnonzero(np.diff(one, prepend=-1, append=len(awake)))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            query = awake[one[begin]]
            new = np.concatenate([scores[query], full[begin:end]])
            found = np.concatenate([places[query], ids[at + two[begin:end]]])
            top = np.lexsort((found, -new))[:k]
            scores[query], places[query] = new[top], found[top]
    query, rank = np.nonzero(scores > -np.inf)
    return query_ids[query], places[query, rank], scores[query, rank]


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` largest inner products with candidates of other ids: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold ``id`` and ``v`` as :func:`whole_vectors` makes them; vectors of
    different widths are compared as if filled up with zeros.  Queries and candidates
    are cut into blocks of bounded size and every pair of blocks is one task's work; a
    task returns at most ``k`` rows per query.  No valid vector gives no rows.
    """
    spark = candidates.sparkSession
    queries, candidates = cut_lineage(queries), cut_lineage(candidates)
    width, n = candidates.agg(F.max(F.size("v")), F.count("*")).first()
    asked_width, asked = queries.agg(F.max(F.size("v")), F.count("*")).first()
    width = max(width or 0, asked_width or 0, 1)
    basis = spark.sparkContext.broadcast(principal_basis(candidates, width))
    across, down = -(-n // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumn("q", block(down)).withColumn("c", every(across)).withColumn("asks", F.lit(True))
    right = candidates.withColumn("c", block(across)).withColumn("q", every(down)).withColumn("asks", F.lit(False))
    cells = left.unionByName(right).groupBy("q", "c").agg(F.collect_list(F.struct("id", "v", "asks")).alias("rows"))

    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            found = []
            for cell in batch["rows"]:
                rows = cell.values
                ids, asks = rows.field("id").to_numpy(), rows.field("asks").to_numpy(zero_copy_only=False)
                vectors = matrix(rows.field("v"), width)
                found.append(best_of_block(ids[asks], vectors[asks], ids[~asks], vectors[~asks], basis.value, k))
            query, place, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0),) * 3
            return {"query_id": pa.array(query.astype(np.int64)), "vec_id": pa.array(place.astype(np.int64)),
                    "score": pa.array(score.astype(np.int64))}
        return handle
    found = map_rows(cells.select("rows"), make, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
