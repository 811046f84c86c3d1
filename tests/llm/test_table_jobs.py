"""Vector search, shards, archives, mixing and the whole pipeline."""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib

import numpy as np
import pytest
from perispark.llm import archives, mixing, search, shards

from tests.llm.conftest import SCHEMA, prose


@pytest.mark.parametrize("blocks", [(1024, 8192, 1024), (7, 60, 16)])
def test_products_match_brute_force(spark, monkeypatch, blocks):
    """Vectors of very different lengths, with ties, zeros, short, null and broken ones."""
    for name, value in zip(("QUERY_BLOCK", "CANDIDATE_BLOCK", "STEP"), blocks):
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=24) * rng.exponential() ** 2], "x") for k in range(400)]
    rows += [(400 + k, rows[k % 5][1], "x") for k in range(30)]
    rows += [(430, [0.0] * 24, "x"), (431, None, "x"), (432, [None] + [1.0] * 23, "x"), (433, [float("nan")] * 24, "x"),
             (434, [float("-inf")] * 24, "x"), (440, [1.0, 2.0], "x"), (460, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    whole = search.whole_vectors(table, "vec_id", "embedding")
    found = search.top_products(whole.where("id % 20 = 0"), whole, 10).collect()
    valid = {k: np.floor(np.pad(np.array(v, np.float32).astype(float), (0, 24 - len(v))) * 1024).astype(np.int64)
             for k, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()}
    expected = {}
    for query in (k for k in valid if k % 20 == 0):
        best = sorted((-int(valid[query] @ v), k) for k, v in valid.items() if k != query)[:10]
        expected |= {(query, rank + 1): (k, -score) for rank, (score, k) in enumerate(best)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected
    assert search.top_products(whole.where("id < 0"), whole.where("id < 0"), 10).count() == 0


def test_shards_are_balanced_and_contiguous(spark, odd_documents, no_documents):
    texts = [prose(k % 300, 5 + k % 60) for k in range(900)] + [None, "", "ä"]
    docs = spark.createDataFrame([(k, t, "en", "s", 0, "own", "", 0) for k, t in enumerate(texts)], SCHEMA)
    rows = shards.shard_by_bytes(docs.repartition(4), 8, whole_share=0.1).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
    held = [sum(r["size"] for r in rows if r.shard == k) for k in range(8)]
    assert max(held) - min(held) < 0.2 * np.mean(held)
    for k in range(8):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    order = [r.text_crc32 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order)
    homes: dict = {}
    for r in rows:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert shards.shard_by_bytes(odd_documents).count() == odd_documents.count()
    assert shards.shard_by_bytes(no_documents).count() == 0


def test_one_large_group_of_copies_is_cut(spark):
    docs = spark.createDataFrame([(k, "copy of one text", "en", "s", 0, "", "", 0) for k in range(800)], SCHEMA)
    counts = [r["count"] for r in shards.shard_by_bytes(docs, 8).groupBy("shard").count().collect()]
    assert counts == [100] * 8


def test_written_shards_hold_all_documents(spark, scratch, odd_documents):
    docs = odd_documents.select("doc_id", "text")
    shards.write_shards(docs, shards.shard_by_bytes(docs, 3), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == docs.count()


def test_archives_round_trip(spark, scratch):
    long = "<p>" + prose(5, 60_000) + "\r\n\r\n</p>"
    html = [None, "", "short", "short", "<a>ä</a>" * 40, "<a>ä</a>" * 40, long, long, "<b>\r\n\r\nWARC/1.1\r\n\r\n</b>" * 9]
    rows = [(k * 3, None if k == 2 else f"http://e.x/ä b\r\n{k}", h, "own") for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    whole = archives.write_archives(pages, scratch)
    new = archives.rewrite_archives(whole)
    found = {r.page_id: r for r in archives.read_archives(new).collect()}
    assert len(found) == len(rows)
    for k, text in enumerate(html):
        raw, first = (text or "").encode(), html.index(text) * 3
        r, again = found[k * 3], len(raw) >= 100 and first != k * 3
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
    for file in new.collect():
        with open(file.path, "rb") as one, open(file["index"]) as index:
            data, places = one.read(), [json.loads(line) for line in index]
        assert len(places) == file.records and sum(p["length"] for p in places) == len(data)
        for place in places:
            member = gzip.decompress(data[place["offset"]:place["offset"] + place["length"]])
            assert member.startswith(b"WARC/1.1\r\n") and place["id"].encode() in member
        with open(file.path.replace(".warc.gz", "-whole.warc.gz"), "rb") as old:
            assert gzip.decompress(old.read()) == gzip.decompress(data)
    empty = archives.write_archives(pages.where("page_id < 0"), f"{scratch}")
    assert archives.read_archives(archives.rewrite_archives(empty)).count() == 0


def test_raking_meets_all_targets():
    rng = np.random.default_rng(2)
    codes = [c.ravel() for c in np.meshgrid(range(5), range(3), range(2))]
    cells, targets = rng.integers(1, 1000, 30).astype(float), [rng.dirichlet(np.ones(n) * 5) for n in (5, 3, 2)]
    factors = mixing.rake(cells, codes, targets)
    weight = cells * np.prod([f[c] for f, c in zip(factors, codes)], axis=0)
    for code, target in zip(codes, targets):
        assert np.bincount(code, weight) / weight.sum() == pytest.approx(target, abs=1e-5)


def test_drawn_documents_meet_the_targets(spark, odd_documents, no_documents):
    rows = [(k, "word " * 8, "en" if k % 3 else "de", f"s{min(k % 10, 2)}", 0, "", "", 0) for k in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = {"source": {"s0": 0.4, "s1": 0.3, "s2": 0.3}, "lang": {"en": 0.5, "de": 0.5}}
    found = mixing.mix_documents(docs, wanted).cache()
    kept = found.where("kept").toPandas()
    for column, shares in wanted.items():
        tokens = kept.n_tokens * kept.copies
        drawn = tokens.groupby(kept[column]).sum() / tokens.sum()
        assert {k: drawn[k] for k in shares} == pytest.approx(shares, abs=0.03)
    assert found.agg({"probability": "max"}).first()[0] == pytest.approx(1.0)
    assert {r.doc_id for r in mixing.mix_documents(docs, wanted).where("kept").collect()} == set(kept.doc_id)
    odd = mixing.mix_documents(odd_documents).collect()
    assert len(odd) == odd_documents.count() and all(0 < r.probability <= 1 for r in odd)
    assert mixing.mix_documents(no_documents).count() == 0


def test_a_rare_source_leaves_the_others_alone(spark):
    """One document of a further source is repeated; the others stay as likely as the budget allows."""
    rows = [(k, "word " * 80, "en", f"s{k % 4}" if k else "rare", 0, "", "", 0) for k in range(20_001)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_documents(docs).cache()
    found = {r.doc_id: r for r in mixed.collect()}
    assert found[0].copies >= 2 and min(r.probability for r in found.values()) > 0.99
    drawn = mixing.draw_documents(docs, mixed)
    assert drawn.columns == docs.columns and drawn.where("doc_id = 0").count() == found[0].copies
    assert drawn.count() == sum(r.copies for r in found.values()) == pytest.approx(20_001, rel=0.01)
    half = mixing.mix_documents(docs, budget=20_001 * 50).agg({"copies": "sum"}).first()[0]
    assert half == pytest.approx(10_000, rel=0.05)


@pytest.mark.parametrize("cells", [50_000, 10])
def test_every_value_has_its_own_target(spark, monkeypatch, cells):
    """Many equally large sources are drawn alike, whether the cells are raked in memory or where they are stored."""
    monkeypatch.setattr(mixing, "LOCAL_CELLS", cells)
    docs = spark.createDataFrame([(k, "text", "en", f"s{k % 450}", 0, "", "", 0) for k in range(900)], SCHEMA)
    found = mixing.mix_documents(docs).collect()
    assert len(found) == 900 and {r.source for r in found} == {f"s{k}" for k in range(450)}
    assert [r.probability for r in found] == pytest.approx([found[0].probability] * 900)


def test_stored_cells_are_raked_like_collected_ones(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{a}", f"l{b}", f"t{c}", float(rng.integers(1, 1000))) for a in range(6) for b in range(3) for c in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    wanted = {"lang": {"l0": 0.7, "l1": 0.3}}
    one, two = ({tuple(r)[:3]: r.weight for r in f(cells, wanted).collect()} for f in (mixing.rake_collected, mixing.rake_stored))
    assert len(one) == 36 and two == pytest.approx(one, rel=1e-3)
    assert all((w == 0) == (k[1] == "l2") for k, w in one.items())


def test_pipeline_keeps_clean_documents(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, small).cache()
        assert docs.columns == columns, name
        assert docs.count() >= {"language": 1.0, "near_copies": 0.8, "secrets": 1.0, "mixing": 0.9}[name] * before
    assert pipeline.STAGES[-1][1](spark, docs, small).count() == docs.count()
