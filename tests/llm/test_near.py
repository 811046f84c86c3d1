"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from perispark.llm import near
from perispark.llm.components import connected_components

from tests.llm.conftest import SCHEMA, prose


def brute_force(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """(set size, smallest reachable id) per document, from plain Python sets and all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", words) if w]
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if (group[a] < group[b] and sets[a] and sets[b]
                        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    group[b], changed = group[a], True
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("block", [512, 8])
def test_groups_match_brute_force(spark, monkeypatch, size, block):
    """Copies with few to many edits, so that some links only hold through a third document; also with tiny blocks."""
    monkeypatch.setattr(near, "SKETCH_BLOCK", block)
    monkeypatch.setattr(near, "TEXT_BLOCK", block)
    rng = random.Random(4)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "One", 4: "one", 5: "two words", 6: "TWO  words", 7: "ÄB c", 8: "äb c"}
    for family in range(6):
        base = prose(family, 90)
        for _ in range(14):
            texts[len(texts)] = edited(base, rng.randrange(0, 14), rng)
    order = list(texts.values())
    rng.shuffle(order)
    texts = dict(enumerate(order))
    rows = [(k, t, None, None, None, None, None, 1) for k, t in texts.items()]
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: r for r in near.near_duplicates(odd_documents, 2, 80).collect()}
    assert len(found) == odd_documents.count()
    assert found[0].n_shingles == 0 and found[0].kept and found[12].kept and found[13].kept
    assert found[5].component_id == found[6].component_id == 4 and found[14].component_id == 3
    assert near.near_duplicates(no_documents, 2, 80).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {k: 0 for k in range(201)} | {500: 500, 501: 500}


def test_similar_pairs_pass_the_signature_batches():
    """Pairs just above the threshold survive pruning, far ones do not."""
    rng = np.random.default_rng(2)
    passed = []
    for shared in (900, 100):
        for _ in range(100):
            common = rng.integers(0, 2**63, shared, dtype=np.uint64)
            pair = [np.concatenate([common, rng.integers(0, 2**63, (1000 - shared), dtype=np.uint64)]) for _ in "ab"]
            sketches = np.stack([near.signature(p).astype(np.uint8) for p in pair])
            passed.append(len(near.plausible_pairs(sketches, np.zeros(2, int), 80)[0]))
    assert sum(passed[:100]) >= 99 and sum(passed[100:]) == 0
