"""Registry answers, patient matching, online routing and the arrival-time registry."""

from __future__ import annotations

import datetime as dt

from perispark.operators.extract import extract_exams, probe_exports
from perispark.operators.joins import salted_lookup
from perispark.operators.pair import latest_images, pair_images
from perispark.operators.registry import (answer_at, answer_intervals, match_patients, patient_demographics,
                                          patient_registry)
from perispark.plans.intake import online_routes
from tests.docs import T0, czm, feed, listing, scan

FEEDS_SCHEMA = "identifier string, fetched_at timestamp, status int, body string"


def feeds_df(spark, rows):
    return spark.createDataFrame(rows, FEEDS_SCHEMA)


def test_registry_answer_rules(spark):
    t = T0
    rows = [("1", t, 200, feed("100001")),
            ("1", t, 200, feed("100001")),                       # repeated row
            ("2", t, 200, feed(None)),                           # empty feed
            ("3", t, 200, feed("100003", entries=2)),            # two entries: the first wins
            ("4", t, 404, "<html><body>not found</body></html>"),
            ("5", t, 200, feed("100005")[:60]),                  # truncated
            ("6", t, -1, None),
            ("7", t, 200, feed("100007")),
            ("7", t + dt.timedelta(hours=1), 500, None),          # the latest answer decides
            ("8", t + dt.timedelta(days=40), 200, feed("100008"))]  # after as_of
    reg = {r["identifier"]: r for r in patient_registry(feeds_df(spark, rows), t + dt.timedelta(days=1)).collect()}
    assert set(reg) == {"1", "2", "3", "4", "5", "6", "7"}
    assert (reg["1"]["known"], reg["1"]["registry_id"], reg["1"]["entries"]) == (True, "100001", 1)
    assert (reg["2"]["known"], reg["2"]["entries"]) == (False, 0)
    assert (reg["3"]["known"], reg["3"]["registry_id"], reg["3"]["entries"]) == (True, "100003", 2)
    for ident in ("4", "5", "6", "7"):
        assert not reg[ident]["known"] and reg[ident]["registry_id"] is None and reg[ident]["entries"] is None, ident


def test_demographics_from_first_entry(spark):
    rows = [("1", T0, 200, feed("100001", entries=2))]
    demo = patient_demographics(patient_registry(feeds_df(spark, rows), None, with_body=True)).collect()
    assert [tuple(r) for r in demo] == [("1", "1234567", "Testperson", "1950-01-02", "U")]


def test_online_routing_rules(spark):
    inbox = "/in/a"
    files = [(inbox, "known.xml", czm(patient_id="1234567", file_reference="k.tif").encode()),
             (inbox, "unknown.xml", czm(patient_id="7777777", file_reference="u.tif").encode()),
             (inbox, "unknown_bad.xml", czm(patient_id="7777777", family_name="", file_reference="b.tif").encode()),
             (inbox, "known_bad.xml", czm(patient_id="1234567", dob="", file_reference="kb.tif").encode()),
             (inbox, "no_image.xml", czm(patient_id="1234567", file_reference="none.tif").encode()),
             (inbox, "padded.xml", czm(patient_id="01234567", file_reference="p.tif").encode())]
    images = listing(spark, [(inbox, n, scan()) for n in ("k.tif", "u.tif", "b.tif", "kb.tif", "p.tif")])
    paired = pair_images(extract_exams(probe_exports(listing(spark, files))), latest_images(images))
    registry = patient_registry(feeds_df(spark, [("1234567", T0, 200, feed("42"))]), None)
    routed = {r["file_name"]: r for r in online_routes(paired, registry).collect()}
    assert (routed["known.xml"]["route"], routed["known.xml"]["registry_id"]) == ("archive", "0000042")
    assert (routed["unknown.xml"]["route"], routed["unknown.xml"]["errors"]) == ("outgoing", [13])
    assert (routed["unknown_bad.xml"]["route"], routed["unknown_bad.xml"]["errors"]) == ("outgoing", [4, 13])
    assert (routed["known_bad.xml"]["route"], routed["known_bad.xml"]["errors"]) == ("error", [5])
    assert routed["no_image.xml"]["route"] == "error" and routed["no_image.xml"]["known"] is None
    assert routed["padded.xml"]["route"] == "outgoing"
    matched = match_patients(paired, registry)
    assert matched.count() == 5


def test_as_of_lookup_against_brute_force(spark):
    base = dt.datetime(2025, 3, 1)
    feeds = [("a", base + dt.timedelta(hours=h), 200, feed("9" if k else None))
             for h, k in [(1, False), (2, False), (5, True), (7, True), (9, False), (12, True)]]
    feeds += [("b", base + dt.timedelta(hours=3), -1, None)]
    times = [base + dt.timedelta(minutes=30 * i) for i in range(30)]
    rows = spark.createDataFrame([(f"r{i}", ident, t) for i, t in enumerate(times) for ident in ("a", "b", "c")],
                                 "rid string, ident string, at timestamp")
    got = answer_at(rows, answer_intervals(feeds_df(spark, feeds)), "ident", "at", ["rid"]).collect()

    def brute(ident, t):
        past = [(f, s, b) for i, f, s, b in feeds if i == ident and f <= t]
        known = bool(past) and max(past)[1] == 200 and "<entry>" in (max(past)[2] or "")
        later_known = sorted(f for i, f, s, b in feeds if i == ident and f > t and s == 200 and "<entry>" in (b or ""))
        return known, (later_known[0] if later_known and not known else None)

    for r in got:
        known, next_known = brute(r["ident"], r["at"])
        assert bool(r["_known"]) == known, (r["ident"], r["at"])
        if not known:
            assert r["_next_known_at"] == next_known, (r["ident"], r["at"])


def test_check_demographics_on_made_up_tables(spark, scratch):
    from perispark.jobs import registry

    inbox = "/in/d"
    folder = f"{scratch}/tables"
    docs = [("same.xml", czm(patient_id="1", file_reference="a.tif")),
            ("dob.xml", czm(patient_id="2", dob="1999-09-09", file_reference="b.tif")),
            ("name.xml", czm(patient_id="3", family_name="Other", file_reference="c.tif")),
            ("bare.xml", czm(patient_id="4", family_name="Anyone", dob="2000-01-01", file_reference="d.tif"))]
    listing(spark, [(inbox, n, d.encode()) for n, d in docs]).write.parquet(f"{folder}/exports.parquet")
    listing(spark, [(inbox, n, scan()) for n in ("a.tif", "b.tif", "c.tif", "d.tif")]) \
        .write.parquet(f"{folder}/images.parquet")
    # A made-up answer whose patient carries neither family name nor birth date.
    bare = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>x/44</id><content><Patient>'
            '<identifier><value value="4"/></identifier></Patient></content></entry></feed>')
    feeds_df(spark, [("1", T0, 200, feed("11")), ("2", T0, 200, feed("22")), ("3", T0, 200, feed("33")),
                     ("4", T0, 200, bare)]).write.parquet(f"{folder}/patient_feeds.parquet")
    got = {r["path"].rsplit("/", 1)[1]: r["code"] for r in registry.check_demographics(spark, folder).collect()}
    assert got == {"same.xml": None, "dob.xml": 16, "name.xml": 15, "bare.xml": None}


def test_copies_for_salted_joins_are_never_broadcast(spark, scratch, capsys):
    exams = spark.createDataFrame([("/in/a.xml", T0, "1")], "path string, mtime timestamp, patient_id string")
    feeds_df(spark, [("1", T0 - dt.timedelta(days=1), 200, feed("100001"))]).write.parquet(f"{scratch}/feeds")
    feeds = spark.read.parquet(f"{scratch}/feeds")
    found = {
        "at a time": answer_at(exams, answer_intervals(feeds), "patient_id", "mtime", ["path"]),
        "latest": salted_lookup(exams, patient_registry(feeds), ["patient_id"], ["identifier"], ["path"]),
    }
    for name, joined in found.items():
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, name
        assert joined.count() == 1, name
