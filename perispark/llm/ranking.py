"""Ranked search of all documents for a set of query texts, by dense blocks of matrix products.

A document's score for an item sums, over the item's terms, the term's weight times its
impact in the document, all in whole numbers.  Items are taken in tiles that share one compact
vocabulary, documents in tiles of their own; the impacts of a document tile are laid out over
the vocabulary, and one matrix product gives the scores of all items of a tile in all its
documents.  Products are computed in float64, which is exact: an impact is at most ``UNIT / 1000``,
a weight at most 1000 times the logarithm of twice the number of documents, and a product sums no
more than ``COLUMNS`` of them, far below 2^53.  Longer vocabularies are added up in integers.

Each task keeps the best documents of every item, with equal scores in order of ``doc_id``,
and a final ranking merges them.  Items are read in blocks of bounded size, so any number of them works.

Null texts hold no terms, so they find nothing and are never found.  Rows that repeat an
``item_id`` count as one item with the terms of them all.  Without documents or items there are no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perispark.llm.words import bytes_of, split_words

UNIT = 1_000_000_000
# Share of a document's relative length in the damping of its term counts, in per cent.
LENGTH_WEIGHT = 50
# Columns of one product, items of one tile, and cells of a document tile.
COLUMNS, ITEMS, CELLS = 4096, 64, 1 << 21
# Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 4_000_000

RANKING_SQL = r"""
WITH docs AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents),
sizes AS (SELECT doc_id, len(words) AS n FROM docs WHERE len(words) > 0),
stats AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes),
uses AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(words) AS term FROM docs) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT AS w
            FROM (SELECT term, count(*) AS df FROM uses GROUP BY term), stats),
items AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total))))::BIGINT AS score
  FROM items JOIN weights USING (term) JOIN uses USING (term) JOIN sizes USING (doc_id), stats GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


class Tile:
    """Some items, the places of their terms in the whole vocabulary, and a matrix of term weights by item."""

    def __init__(self, items: list[set[bytes]], places: dict[bytes, int], weights: np.ndarray):
        self.columns = np.array(sorted({places[t] for terms in items for t in terms}), int)
        self.weights = np.zeros((len(items), len(self.columns)))
        for row, terms in enumerate(items):
            own = np.array([places[t] for t in terms], int)
            self.weights[row, np.searchsorted(self.columns, own)] = weights[own]

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Exact scores, shape (items, documents), of documents with ``impacts`` over the whole vocabulary."""
        found = np.zeros((len(self.weights), len(impacts)), np.int64)
        for at in range(0, len(self.columns), COLUMNS):
            part = slice(at, at + COLUMNS)
            found += (self.weights[:, part] @ impacts[:, self.columns[part]].T).astype(np.int64)
        return found


class Best:
    """The ``k`` best documents of one item so far, equal scores by ascending document."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def count_documents(documents: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents that hold a word, all their words, and how many documents hold each of ``terms``."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = Counter(), 0, 0
        for batch in batches:
            for text in bytes_of(batch["text"]):
                words = split_words(text)
                docs, total = docs + bool(words), total + len(words)
                held.update(sent.value.intersection(words))
        # Blanks are no terms, so they can name the totals.
        found = {**held, b" ": docs, b"  ": total}
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})
    counted = documents.select("text").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r.term): r.n for r in counted.collect()}
    return found.pop(b" ", 0), found.pop(b"  ", 0), found


def search_block(items: list[tuple[int | None, str]], documents: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents that each task finds for every item of a block: ``item_id, doc_id, score``."""
    terms: dict[int | None, set[bytes]] = {}
    for item, text in sorted(items, key=lambda i: (i[0] is None, i)):
        terms.setdefault(item, set()).update(split_words(text.encode()))
    vocabulary = sorted(set().union(*terms.values()))
    docs, total, held = count_documents(documents, set(vocabulary))
    places = {t: k for k, t in enumerate(vocabulary)}
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(t, 0) + 1))) for t in vocabulary], float)
    names = list(terms)
    tiles = [Tile([terms[i] for i in names[at:at + ITEMS]], places, weights) for at in range(0, len(names), ITEMS)]
    sent = documents.sparkSession.sparkContext.broadcast((places, tiles))
    height = max(CELLS // max(len(vocabulary), 1), 16)

    def lay_out(texts: list[bytes], places: dict[bytes, int]) -> np.ndarray:
        impacts = np.zeros((len(texts), len(places)))
        for row, text in zip(impacts, texts):
            words = split_words(text)
            found = Counter(filter(places.__contains__, words))
            if found:
                damped = 20 * (100 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) * docs // total)
                tf = np.fromiter(found.values(), np.int64, len(found))
                row[[places[t] for t in found]] = UNIT * tf // (1000 * tf + damped)
        return impacts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, tiles = sent.value
        best = [[Best(k) for _ in tile.weights] for tile in tiles]
        for batch in batches:
            for at in range(0, len(batch), height):
                part = batch.slice(at, height)
                ids, impacts = part["doc_id"].to_numpy(), lay_out(list(bytes_of(part["text"])), places)
                for tile, kept in zip(tiles, best):
                    scores = tile.scores(impacts)
                    good = scores >= np.array([b.least for b in kept])[:, None]
                    for row in np.flatnonzero(good.any(axis=1)):
                        kept[row].add(scores[row, good[row]], ids[good[row]])
        flat = [b for kept in best for b in kept]
        for item, b in zip(names, flat):
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(b.docs), pa.int64()), "doc_id": b.docs, "score": b.scores})
    return documents.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit each item (``item_id, text``) best."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    place = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [search_block([tuple(r) for r in items.where(place == b).collect()], documents, k) for b in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
