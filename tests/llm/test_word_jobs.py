"""Source distances, ranked search and licence scan, against reference SQL and plain counting."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest
from perispark.llm import divergence, jobs, licenses, ranking

from tests.compare import norm
from tests.llm.conftest import SCHEMA

CASES = [(jobs.source_divergence, divergence.AUDIT_SQL), (jobs.ranked_documents, ranking.RANKING_SQL)]


def rows(found) -> list[tuple]:
    return sorted((norm(tuple(r)) for r in found), key=repr)


def expected(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return rows(con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=["divergence", "ranking"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    found = job(spark, f"{data_root}/{scale}")
    assert rows(found.collect()) == expected(f"{data_root}/{scale}", sql, found.columns)


def test_many_index_blocks_give_the_same_distances(spark, small, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 300)
    found = jobs.source_divergence(spark, small)
    assert rows(found.collect()) == expected(small, divergence.AUDIT_SQL, found.columns)


def test_distances_of_odd_groups(spark, odd_documents, no_documents):
    assert divergence.audit_sources(no_documents).count() == 0
    # No term is in ten documents of a language, so all distances are zero, and no term leads.
    found = divergence.audit_sources(odd_documents).collect()
    assert {(r.lang, r.source, r.item, r.value, r.rank) for r in found} == {
        (lang, a, b, 0, 1) for lang in ("", "en") for a, b in (("", "s1"), ("s1", ""))}
    # A group without terms is compared by its unused shares: p = q + 1 differs too little to count.
    texts = [(k, "Tree house", "en", "s1", 1, "", "", 0) for k in range(10)] + [(99, None, "en", "s2", 1, "", "", 0)]
    found = {(r.source, r.part, r.item): r.value for r in divergence.audit_sources(spark.createDataFrame(texts, SCHEMA)).collect()}
    p, q = 1 + 10**9 * 12 // 24, 1 + 10**9 * 2 // 4
    assert found == {("s1", "pair", "s2"): 2 * ((p - q) ** 2 // (p + q)), ("s2", "pair", "s1"): 2 * ((p - q) ** 2 // (p + q))}


def test_long_vocabularies_are_summed_over_several_products(monkeypatch):
    monkeypatch.setattr(ranking, "COLUMNS", 7)
    rng = np.random.default_rng(1)
    places = {b"%d" % k: k for k in range(60)}
    weights = rng.integers(0, 30_000, 60).astype(float)
    items = [set(rng.choice(list(places), 25)) for _ in range(9)]
    impacts = rng.integers(0, 1_000_000, (13, 60)).astype(float)
    plain = [[sum(int(weights[places[t]] * row[places[t]]) for t in terms) for row in impacts] for terms in items]
    assert ranking.Tile(items, places, weights).scores(impacts).tolist() == plain


def test_equal_scores_rank_by_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 10)
    texts = ["red blue", "green", None, "", "red BLUE", "red; blue", "blue blue green"]
    documents = spark.createDataFrame([(k, t, "", "", 0, "", "", 0) for k, t in enumerate(texts * 3)], SCHEMA)
    items = spark.createDataFrame([(1, "Red"), (1, "blue"), (1, "Red"), (2, "green"), (3, None), (4, "unseen"), (None, "green")],
                                  "item_id long, text string")
    found = ranking.rank_documents(items, documents, k=4).collect()
    by_item = lambda item: [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r["rank"]) if r.item_id == item]
    assert by_item(1) == [(1, 0), (2, 4), (3, 5), (4, 7)]
    assert by_item(2) == by_item(None) == [(1, 1), (2, 8), (3, 15), (4, 6)]
    assert not by_item(3) and not by_item(4)
    assert ranking.rank_documents(items.where("false"), documents).count() == 0
    assert ranking.rank_documents(items, documents.where("false")).count() == 0


# Notices made up for the test.
NOTICES = ["Under the MIT License. mit, license; MIT-licenses", "GNU\nGeneral  Public\tLicense", "cc by cc by", "ccby éapache license",
           "apache license mit license apache", None, "", "Apache\x00License", "MIT 日 License", "x" * 50_000 + " CC BY"]


def test_base_phrases_match_plain_search(spark):
    documents = spark.createDataFrame([(k, t, "", "", 0, "", "", 0) for k, t in enumerate(NOTICES)], SCHEMA)
    for row in licenses.scan_licenses(documents).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), NOTICES[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}


@pytest.mark.parametrize("expression,score,labels", [
    ("MIT", 0.2, {"mit"}), ("MIT OR GPL-2.0-only", 0.2, {"mit", "gpl"}), ("MIT AND GPL-2.0-only", 0.8, {"mit", "gpl"}),
    ("MIT OR GPL-2.0 AND AGPL-3.0", 0.2, {"mit", "gpl", "agpl"}), ("(MIT OR GPL-2.0) AND AGPL-3.0", 1.0, {"mit", "gpl", "agpl"}),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", 0.5, {"gpl"}), ("MPL-2.0 */ int main", 0.5, {"mpl"}),
    ("LicenseRef-own", 1.0, set()), ("", 0.0, set()), ("MIT OR", 0.2, {"mit"}), ("((MIT", 0.2, {"mit"}), (") MIT", 0.0, set()),
    ("MIT\nOR GPL-2.0", 0.2, {"mit"})])
def test_expressions_behind_a_tag(expression, score, labels):
    found = licenses.LicenceScanner().scan(f"été x\n# SPDX-License-Identifier: {expression}".encode())
    assert (found.score, found.labels, found.base) == (score, labels, set())


def test_licences_of_odd_documents(spark, odd_documents, no_documents):
    assert licenses.scan_licenses(no_documents).count() == 0
    found = licenses.scan_licenses(odd_documents).collect()
    assert len(found) == odd_documents.count() and {(r.labels, r.score) for r in found} == {("", 0.0)}
