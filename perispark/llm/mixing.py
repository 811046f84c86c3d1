"""Mixing documents to target shares of sources, languages and topics.

Token totals per cell of source, language and topic are raked: in turn, the
weights of each column's values are scaled until that column's shares meet their
targets, and again until all of them do.  A document's weight is the product of
its three factors.  Scaled to a budget of tokens, the weights are the expected
numbers of copies: a document is drawn as often as the whole part says, and once
more with the remainder as its probability.  That meets all targets in expectation,
and a rare value is repeated instead of thinning out all others.
"""

from __future__ import annotations

from warnings import warn

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.llm.rows import free_name
from perispark.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from perispark.session import cut_lineage

COLUMNS = ("source", "lang", "topic")
# Up to so many cells are raked in memory; more are raked where they are stored, by the same steps.
LOCAL_CELLS = 50_000
# Shares follow the token totals to this power: 1 keeps them, 0 makes them equal.
FLATTEN = 0.9
# Raking ends when no cell's weight moves by this share any more, or after so many rounds.
CLOSE, ROUNDS = 1e-5, 200
UNSETTLED = f"the targets contradict each other: shares still moved after {ROUNDS} rounds"


def text_topic(text: Column) -> Column:
    """A plain topic of a text by what it holds: legal notices, contact data, tables or prose."""
    return (F.when(text.contains("License") | text.contains("rights reserved"), "legal")
            .when(text.contains("@"), "contact").when(text.contains(" | "), "tables").otherwise("prose"))


def flattened_targets(totals: dict[str, float], power: float = FLATTEN) -> dict[str, float]:
    """Target shares that follow the totals to ``power``."""
    raised = {k: max(v, 0.0) ** power for k, v in totals.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray]) -> list[np.ndarray]:
    """One factor per value of each column, such that every column's weighted shares meet its targets.

    ``cells`` holds token totals and ``codes`` each cell's value number per column.
    Values without tokens keep the factor 1.  Where targets contradict each other, the
    weights settle with the last column's targets met.
    """
    factors = [np.ones(len(t)) for t in targets]
    total = cells.sum()
    for _ in range(ROUNDS):
        moved = np.ones(len(cells))
        for k, target in enumerate(targets):
            weight = cells * np.prod([f[c] for f, c in zip(factors, codes)], axis=0)
            held = np.bincount(codes[k], weight, len(target))
            change = np.where(held > 0, target * total / np.maximum(held, 1e-300), 1.0)
            factors[k] *= change
            moved *= change[codes[k]]
        if np.abs(moved - 1).max(initial=0) < CLOSE:
            break
    else:
        warn(UNSETTLED)
    return factors


def rake_collected(counted: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """The cells with their ``weight``, raked in memory."""
    cells = sorted(counted.select(*COLUMNS, "tokens").collect())
    tokens = np.array([c.tokens for c in cells], float)
    codes, wanted = [], []
    for column in COLUMNS:
        number = {v: k for k, v in enumerate(sorted({c[column] for c in cells}))}
        codes.append(np.array([number[c[column]] for c in cells], int))
        share = targets.get(column) or flattened_targets(dict(zip(number, np.bincount(codes[-1], tokens, len(number)))))
        found = np.array([share.get(v, 0.0) for v in number])
        wanted.append(found / max(found.sum(), 1e-300))
    weights = np.prod([f[c] for f, c in zip(rake(tokens, codes, wanted), codes)], axis=0)
    return counted.sparkSession.createDataFrame([(*c, float(w)) for c, w in zip(cells, weights)],
                                                ", ".join(f"{c} string" for c in COLUMNS) + ", tokens double, weight double")


def rake_stored(counted: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """The cells with their ``weight``, raked by ``rake``'s steps on tables: one of factors per column, with a row per value."""
    spark, total = counted.sparkSession, counted.agg(F.sum("tokens")).first()[0]
    tables, few = {}, {}
    for column in COLUMNS:
        values = counted.groupBy(column).agg(F.sum("tokens").alias("held"))
        if targets.get(column):
            given = spark.createDataFrame([(v, float(s)) for v, s in targets[column].items()], f"{column} string, share double")
            values = values.join(given, column, "left").select(column, F.coalesce("share", F.lit(0.0)).alias("share"))
        else:
            values = values.select(column, F.pow("held", F.lit(FLATTEN)).alias("share"))
        values = cut_lineage(values)
        whole, count = values.agg(F.sum("share"), F.count("*")).first()
        few[column] = count <= BROADCAST_ROW_LIMIT
        tables[column] = values.select(column, (F.col("share") / max(whole, 1e-300)).alias("share"),
                                       F.lit(1.0).alias("factor"), F.lit(1.0).alias("change"))

    def product(name: str) -> DataFrame:
        """The cells with the product of their values' ``name`` as ``weight``."""
        found, weight = counted, F.lit(1.0)
        for column, table in tables.items():
            table = table.select(column, F.col(name).alias(f"{column}_{name}"))
            found, weight = found.join(F.broadcast(table) if few[column] else table, column), weight * F.col(f"{column}_{name}")
        return found.select(*COLUMNS, "tokens", weight.alias("weight"))
    for _ in range(ROUNDS):
        for column in COLUMNS:
            held = product("factor").groupBy(column).agg(F.sum(F.col("tokens") * F.col("weight")).alias("held"))
            change = F.when(F.col("held") > 0, F.col("share") * total / F.col("held")).otherwise(1.0)
            tables[column] = cut_lineage(tables[column].join(held, column).select(
                column, "share", (F.col("factor") * change).alias("factor"), change.alias("change")))
        if product("change").agg(F.max(F.abs(F.col("weight") - 1))).first()[0] < CLOSE:
            break
    else:
        warn(UNSETTLED)
    return cut_lineage(product("factor"))


def mix_documents(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 17,
                  topic: Column | None = None, budget: float | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability``, ``kept`` and ``copies``.

    ``targets`` gives the wanted share of tokens by column and value; a column left
    out gets the flattened shares of the corpus.  Null sources and languages are
    values of their own, named by the empty text.  Tokens are counted as a quarter of
    the text's characters, one at least.  ``budget`` is the number of tokens to draw,
    repeats included; without one it is what the corpus holds.  ``copies`` says how
    often a document is drawn, ``kept`` whether it is at all and ``probability`` how
    likely that was.  A hash of its id and ``seed`` decides about the last copy, so a
    rerun draws the same documents.
    """
    topic = text_topic(F.coalesce("text", F.lit(""))) if topic is None else topic
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                            F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce(topic, F.lit("")).alias("topic"),
                            F.ceil((F.coalesce(F.length("text"), F.lit(0)) + 1) / 4).alias("n_tokens"))
    counted = cut_lineage(rows.groupBy(*COLUMNS).agg(F.sum("n_tokens").cast("double").alias("tokens")))
    small = counted.limit(LOCAL_CELLS + 1).count() <= LOCAL_CELLS
    cells = (rake_collected if small else rake_stored)(counted, targets or {})
    held, weighed = cells.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("weight"))).first()
    scale = (held if budget is None else budget) / weighed if weighed else 0.0
    # Rounded, so that a weight of one is not a hair less.
    expected = cells.select(*COLUMNS, F.round(F.col("weight") * scale, 9).alias("expected"))
    rows = rows.join(bounded_broadcast(expected), [*COLUMNS], "left")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("expected")
    copies = whole + (draw < F.col("expected") - whole).cast("long")
    return rows.select("doc_id", *COLUMNS, "n_tokens", F.least("expected", F.lit(1.0)).alias("probability"),
                       (copies > 0).alias("kept"), copies.alias("copies"))


def draw_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as its ``copies`` in ``mixed``."""
    name = free_name(documents, "copies")
    copies = mixed.where("kept").groupBy("doc_id").agg(F.max("copies").alias(name))
    drawn = documents.join(copies, "doc_id").withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name))))
    return drawn.select(*documents.columns)
