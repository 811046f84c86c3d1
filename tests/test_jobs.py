"""Every job over one small made-up clinic, with its rows written out by hand."""

from __future__ import annotations

import base64
import datetime as dt
import xml.etree.ElementTree as ET

import pytest

from perispark.jobs import intake, messages, registry, routing
from tests.docs import T0, czm, feed, hfa, listing, scan

EXPORTS = {
    "/in/a/ok.xml": czm(),
    "/in/a/bad.xml": "<CZM-XML>",
    "/in/a/lost.xml": czm(file_reference="lost.tif", patient_id="", study_date="2025-02-23"),
    "/in/a/far.xml": czm(patient_id="99", study_date="2025-02-22", laterality="B"),
    "/in/b/note.xml": "<Note/>",
    "/in/b/h_OU_.xml": hfa(),
    "/in/b/id.xml": czm(patient_id="12a", file_reference="h_OU_.tif"),
    "/in/a/again.xml": czm(study_date="2024-01-01", laterality="R"),
}
SCANS = {"/in/a/exam.tif": scan(), "/in/a/bad.tif": b"II*\0cut short", "/in/b/h_OU_.tif": scan(seed=2)}
LATER = T0 + dt.timedelta(days=1)


def minute(n: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("clinic"))
    split = lambda files: [(*p.rsplit("/", 1), c if isinstance(c, bytes) else c.encode()) for p, c in files.items()]
    exports, images = listing(spark, split(EXPORTS)), listing(spark, split(SCANS), start=minute(2))
    exports.union(exports.limit(3)).write.parquet(f"{folder}/exports.parquet")
    images.union(images.limit(1)).write.parquet(f"{folder}/images.parquet")
    answers = [("1234567", T0, 200, feed("77"))] * 2 + [
        ("99", T0 + dt.timedelta(days=10), 200, feed("99")), ("x", T0, 200, feed(None)), ("y", T0, 200, "<html"),
        ("z", T0, 500, "<html/>"), ("m", T0, 200, feed("5", 2))]
    outcome = '<OperationOutcome xmlns="http://hl7.org/fhir"><issue><details value="{}"/></issue></OperationOutcome>'
    log = [(1, T0, outcome.format("stored"), 201, 2, 7), (2, T0, outcome.format("stored"), 200, 2, 7), (3, T0, None, 201, 2, 8),
           (4, T0, "<html><p>busy</html>", 201, 2, 8), (5, T0, "<OperationOutcome/>", 201, 2, 9)]
    for name, rows, schema in (
            ("patient_feeds", answers, "identifier string, fetched_at timestamp, status int, body string"),
            ("directories", [(5, "/in/a"), (3, "/in/a"), (9, "/in/b/")], "id long, dir_path string"),
            ("fault_codes", [(2, "unreadable"), (12, "no scan"), (14, "odd id"), (17, "unknown form")], "code int, description string"),
            ("comms_log", log, "id long, report_time timestamp, result string, return_code int, resource_type_id int, field_report_id long")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_path(df, *columns: str) -> dict:
    """Values per file name; a file with two rows fails."""
    rows = df.collect()
    found = {r["path"].rsplit("/", 1)[1].rsplit(".", 1)[0]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]]
             for r in rows}
    assert len(found) == len(rows)
    return found


ERRORS = {"ok": [], "bad": [2], "lost": [6, 12], "far": [], "note": [17], "h_OU_": [12], "id": [14], "again": []}


def test_extraction_jobs(spark, clinic):
    assert by_path(intake.detect_dialect(spark, clinic), "dialect") == {
        "ok": "czm", "lost": "czm", "far": "czm", "note": "other", "h_OU_": "hfa", "id": "czm", "again": "czm"}
    assert by_path(intake.check_required(spark, clinic), "missing") == {
        "ok": [], "lost": [6], "far": [], "h_OU_": [], "id": [], "again": []}
    assert by_path(intake.check_identifier(spark, clinic), "bad_id", "code") == {
        "ok": (False, None), "far": (False, None), "h_OU_": (False, None), "id": (True, 14), "again": (False, None)}
    assert by_path(intake.late_studies(spark, clinic), "delay_days") == {"ok": 299, "far": 7, "id": 299, "again": 425}


def test_pairing_and_errors(spark, clinic):
    assert by_path(routing.filter_by_error(spark, clinic), "errors") == {n: e for n, e in ERRORS.items() if e}
    assert by_path(routing.filter_by_error(spark, clinic, 12), "errors") == {"lost": [6, 12], "h_OU_": [12]}
    assert routing.filter_by_error(spark, clinic, 5).count() == 0
    assert by_path(routing.pair_sibling_images(spark, clinic), "sibling_name", "sibling_path") == {
        "bad": ("bad.tif", "/in/a/bad.tif"), "lost": ("lost.tif", None), "h_OU_": ("h_OU_.tif", "/in/b/h_OU_.tif")}
    got = {(r["path"], r["code"]): r["description"] for r in routing.describe_errors(spark, clinic).collect()}
    assert got == {("/in/a/bad.xml", 2): "unreadable", ("/in/a/lost.xml", 6): None, ("/in/a/lost.xml", 12): "no scan",
                   ("/in/b/note.xml", 17): "unknown form", ("/in/b/h_OU_.xml", 12): "no scan", ("/in/b/id.xml", 14): "odd id"}
    assert by_path(routing.route_offline(spark, clinic), "route") == {n: "error" if e else "archive" for n, e in ERRORS.items()}


def test_reports_per_clinic_folder(spark, clinic):
    day = T0.date()
    assert {tuple(r) for r in routing.site_daily_intake(spark, clinic).collect()} == {
        ("/in/a", day, 5, 3, 2, 0.4), ("/in/b", day, 3, 0, 3, 1.0)}
    third = 1 / 3
    assert {tuple(r) for r in routing.reject_reasons_by_site(spark, clinic).collect()} == {
        ("/in/a", 2, "unreadable", 1, 0.2, 1), ("/in/a", 6, None, 1, 0.2, 2), ("/in/a", 12, "no scan", 1, 0.2, 3),
        ("/in/b", 12, "no scan", 1, third, 1), ("/in/b", 14, "odd id", 1, third, 2), ("/in/b", 17, "unknown form", 1, third, 3)}
    assert {tuple(r) for r in routing.image_arrival_lag(spark, clinic).collect()} == {
        ("/in/a", 3, 1, 120, third), ("/in/b", 1, 0, -120, 0.0)}


def test_patient_history_is_in_study_order(spark, clinic):
    test = "Central 24-2 Threshold Test"
    got = {r["patient_id"]: r for r in routing.patient_exam_history(spark, clinic).collect()}
    assert set(got) == {"1234567", "99"}
    assert tuple(got["1234567"])[1:7] == (2, 1, 1, 0, "2024-01-01", "2024-05-06")
    assert [tuple(s) for s in got["1234567"]["studies"]] == [
        ("2024-01-01", "10:11:12.000", "R", test), ("2024-05-06", "10:11:12.000", "L", test)]
    assert tuple(got["99"])[1:5] == (1, 0, 0, 1)


def test_registry_jobs(spark, clinic):
    assert by_path(registry.unknown_patients(spark, clinic, LATER), "code") == {"far": 13, "id": 13}
    assert by_path(registry.unknown_patients(spark, clinic), "code") == {"id": 13}
    assert by_path(registry.late_patient_release(spark, clinic), "released_at", "registry_id") == {
        "far": (T0 + dt.timedelta(days=10), "0000099"), "id": (None, None)}
    first, tenth = T0.date(), T0.date() + dt.timedelta(days=10)
    assert {tuple(r) for r in registry.registry_lookup_health(spark, clinic).collect()} == {
        (first, 200, 4, 4, 1, 1, 1), (first, 500, 1, 1, 0, 0, 0), (tenth, 200, 1, 1, 0, 0, 0)}


def calls(folder) -> dict[str, int]:
    return {p.name: len(p.read_text()) for p in folder.iterdir()}


def test_scan_jobs(spark, clinic):
    media = by_path(messages.render_media(spark, clinic), "subject", "content_type", "title", "data")
    assert media == {p.rsplit("/", 1)[1][:-4]: ("media/med-1", "image/tiff", p.rsplit("/", 1)[1], base64.b64encode(b).decode())
                     for p, b in SCANS.items()}
    gifs = by_path(messages.convert_images(spark, clinic), "width", "height", "gif")
    assert {n: (w, h, bytes(g[:6])) for n, (w, h, g) in gifs.items()} == {n: (64, 48, b"GIF89a") for n in ("exam", "h_OU_")}
    sizes = by_path(messages.image_renditions(spark, clinic, (0, 0, 32, 32), (16, 20)), "full_width", "full_height",
                    "thumb_width", "thumb_height")
    assert sizes == {n: (64, 48, 16, 16) for n in ("ok", "far", "again")}
    payloads = by_path(messages.render_offline_payloads(spark, clinic), "payload_name", "placeholder", "message")
    assert {n: p[:2] for n, p in payloads.items()} == {
        n: ("exam.fmes", f"__OE_PATIENT_ID_{i}__") for n, i in (("ok", "1234567"), ("far", "0000099"), ("again", "1234567"))}
    values = {e.tag: e.get("value") for e in ET.fromstring(payloads["far"][2])}
    assert (values["eye"], values["study_datetime"]) == ("B", "2025-02-22 10:11:12.000")
    assert base64.b64decode(values["image_scan_data"])[:6] == b"GIF89a"
