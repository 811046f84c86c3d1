"""How far the word use of each source departs from that of every other source of its language.

Each language keeps the terms that enough of its documents hold.  A term's share in
a group of documents (one source of one language) is smoothed, scaled to whole numbers
and compared by the squared difference over the sum.

Comparing all groups of a language follows Gustavson's scheme for sparse products.  Terms
are dealt into blocks; a block is an index from each term to the groups that use it.  One
group at a time scatters its terms through that index into one accumulator with a place per
peer, so no pair of postings ever leaves the task.  Only terms that both groups use are met
that way.  What the others add follows from how many terms a group uses how often, against
the share of an unused term in the peer, and is added per pair of groups.

Null texts, languages and sources count as empty.  A group without any term is compared like
all others, and a language that keeps no term has zero distances.  No documents give no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perispark.llm.words import LETTERS, bytes_of, split_words
from perispark.operators.joins import bounded_broadcast
from perispark.session import work_dir

SCALE = 1_000_000_000
# Terms that a task counts before it hands the counts on.
HELD_TERMS = 200_000
# Postings of one index block, about.
BLOCK_POSTINGS = 50_000
ROWS_PER_BATCH = 20_000

AUDIT_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
uses AS (SELECT doc, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
filled AS (SELECT lang, source, term, coalesce(n, 0) AS n
           FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2))
                  // (sum(n) OVER (PARTITION BY lang, source) + 2 * count(*) OVER (PARTITION BY lang, source)) AS p
           FROM filled),
whole AS (SELECT lang, term, sum(n) AS n FROM counts GROUP BY lang, term),
whole_shares AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2))
                        // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang)) AS q FROM whole),
found AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(d.value, 0) AS value
  FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source
  LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
             FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL) d
    ON d.lang = g.lang AND d.source = g.source AND d.item = h.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares JOIN whole_shares USING (lang, term)
  WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: uses of each term, and documents that hold it, counted within each task."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def hand_on(held: dict) -> Iterator[pa.RecordBatch]:
        rows = ((lang, source, term, n, docs[term]) for (lang, source), (uses, docs) in held.items() for term, n in uses.items())
        while part := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), bytes_of(batch["text"])):
                words = split_words(text, LETTERS)
                uses, docs = held[lang, source]
                uses.update(words)
                docs.update(set(words))
            if sum(len(uses) for uses, _ in held.values()) > HELD_TERMS:
                yield from hand_on(held)
                held.clear()
        yield from hand_on(held)
    return (documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def scaled_share(n, total, terms) -> Column:
    """A count's smoothed share of ``total``, in units of ``1 / SCALE``; null without terms."""
    wide = F.lit(SCALE).cast("decimal(38,0)")
    return F.when(terms > 0, F.lit(1).cast("long") + F.call_function("div", wide * (n + 2), total + 2 * terms))


def distance(p, q):
    """Squared difference over sum, in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def scatter_block(block: pa.Table) -> pa.Table:
    """For every two groups of a block, what the terms that both use add beyond the terms' single corrections.

    ``block`` has ``lang, source, term, p, unused``, the last being the group's share of an unused term.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)
    sources, terms = (block[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    group, term = (c.indices.to_numpy().astype(np.int64) for c in (sources, terms))
    share, unused = block["p"].to_numpy(), block["unused"].to_numpy()
    n_groups = len(sources.dictionary)
    base = np.zeros(n_groups, np.int64)
    base[group] = unused
    # The index: postings by term, with the place of each term's first one.
    by_term = np.argsort(term, kind="stable")
    peers, peer_share = group[by_term], share[by_term]
    first = np.searchsorted(term[by_term], np.arange(len(terms.dictionary) + 1))
    by_group = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[by_group], np.arange(n_groups + 1))
    out: tuple[list, list, list] = ([], [], [])
    for k in range(n_groups):
        own = by_group[ends[k]:ends[k + 1]]
        start, size = first[term[own]], first[term[own] + 1] - first[term[own]]
        place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        mine, peer, theirs = np.repeat(share[own], size), peers[place], peer_share[place]
        added = apart(mine, theirs) - apart(mine, base[peer]) - apart(base[k], theirs) + apart(base[k], base[peer])
        row = np.zeros(n_groups, np.int64)
        np.add.at(row, peer, added)
        row[k] = 0
        met = np.flatnonzero(row)
        out[0].append(np.full(len(met), k))
        out[1].append(met)
        out[2].append(row[met])
    one, other, value = map(np.concatenate, out)
    return pa.table({"lang": pa.array([block["lang"][0].as_py()] * len(value), pa.string()), "source": sources.dictionary.take(pa.array(one)),
                     "item": sources.dictionary.take(pa.array(other)), "value": value})


def audit_sources(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: each source's distance to every other one, and its own leading terms.

    Part ``pair`` ranks the other sources of the language by distance, all of them.  Part ``term``
    ranks the ``top`` terms that the source uses more than its language does.  Terms count from
    ``least`` documents of the language on.
    """
    spark = documents.sparkSession
    named = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    by_term = Window.partitionBy("lang", "term")
    kept = (count_terms(named).withColumn("lang_n", F.sum("n").over(by_term)).withColumn("lang_docs", F.sum("docs").over(by_term))
            .withColumn("leads", (F.col("source") == F.min("source").over(by_term)).cast("long"))
            .where(F.col("lang_docs") >= least).select("lang", "source", "term", "n", "lang_n", "leads"))
    stored = work_dir(spark, "source-terms")
    kept.write.parquet(f"{stored}/terms")
    kept = spark.read.parquet(f"{stored}/terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("leads").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "used", "terms", "lang_total"]))
    unused = scaled_share(F.lit(0), F.col("total"), F.col("terms"))
    groups.select("*", unused.alias("unused")).write.parquet(f"{stored}/groups")
    groups = spark.read.parquet(f"{stored}/groups")
    shares = kept.join(bounded_broadcast(groups), ["lang", "source"]).withColumn(
        "p", scaled_share(F.col("n"), F.col("total"), F.col("terms")))

    blocks = kept.count() // BLOCK_POSTINGS + 1
    both_use = (shares.select("lang", "source", "term", "p", "unused", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
                .groupBy("lang", "block").applyInArrow(scatter_block, "lang string, source string, item string, value long"))
    # How many terms a group uses at each share; those it does not use have the share of an unused one.
    spectrum = (shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
                .unionByName(groups.select("lang", "source", F.col("unused").alias("p"), (F.col("terms") - F.col("used")).alias("times"))))
    peers = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    alone = (spectrum.join(bounded_broadcast(peers), "lang").where("source <> item").groupBy("lang", "source", "item")
             .agg(F.sum(F.col("times") * distance(F.col("p"), F.col("item_unused"))).alias("value")))
    neither = (groups.join(bounded_broadcast(peers), "lang").where("source <> item")
               .select("lang", "source", "item", (-F.col("terms") * distance(F.col("unused"), F.col("item_unused"))).alias("value")))
    pairs = (both_use.unionByName(alone).unionByName(neither)
             .unionByName(alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
             .groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    q = scaled_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    leading = (shares.withColumn("q", q).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(leading.withColumn("part", F.lit("term")).select(*columns)))
