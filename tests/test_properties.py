"""Properties over generated inputs: escaping round trips, one route per export, partition independence."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perispark.functions.text import xml_escape
from perispark.functions.xmlprobe import XmlProber
from perispark.operators.extract import EXAM_SPEC, extract_exams, probe_exports
from perispark.operators.pair import latest_images, pair_images
from perispark.plans.intake import offline_routes
from perispark.operators.render import measurement_message
from tests.docs import czm, listing, scan

# Printable text without XML-forbidden control characters, as device fields may carry.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=20)
FIELDS = ("family_name", "given_name", "patient_id", "dob", "study_date", "study_time", "laterality",
          "test_name", "test_strategy", "file_reference")


def escape_text(value: str) -> str:
    return value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


@settings(max_examples=200, deadline=None)
@given(st.fixed_dictionaries({f: TEXT for f in FIELDS}))
def test_extraction_returns_written_values(values):
    doc = czm(**{k: escape_text(v) for k, v in values.items()})
    got = XmlProber(EXAM_SPEC).probe(doc.encode("utf-8"))
    names = XmlProber(EXAM_SPEC).names
    row = dict(zip(["wellformed", "root", *names], got))
    assert row["wellformed"] and row["root"] == "CZM-XML"
    expect = {"last_name": "family_name", "first_name": "given_name", "patient_id": "patient_id",
              "dob": "dob", "study_date": "study_date", "study_time": "study_time", "laterality": "laterality",
              "pattern": "test_name", "strategy": "test_strategy", "file_reference": "file_reference"}
    for column, field in expect.items():
        # XML normalises a carriage return to a line feed.
        assert row[column] == values[field].replace("\r\n", "\n").replace("\r", "\n"), column


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.fixed_dictionaries({"eye": TEXT, "file_reference": TEXT, "test_name": TEXT}), min_size=1,
                max_size=5))
def test_message_values_parse_back(spark, rows):
    df = spark.createDataFrame(
        [(r["eye"], r["file_reference"], r["test_name"], "2024-01-02", "10:00", "x") for r in rows],
        "eye string, file_reference string, test_name string, study_date string, study_time string, "
        "test_type string")
    got = df.select(measurement_message(F.lit("0001234"), F.lit(b"GIF").cast("binary"),
                                        F.lit(None).cast("binary")).alias("m")).collect()
    for r, m in zip(rows, got):
        root = ET.fromstring(m["m"])
        assert root.tag == "MeasurementVisualFieldHumphrey"
        values = {child.tag: child.get("value") for child in root}
        assert (values["eye"], values["file_reference"], values["pattern"]) == (
            r["eye"], r["file_reference"], r["test_name"])


def test_xml_escape_round_trips_through_a_parser(spark):
    values = ['a&b', '<x>', 'q"uote', "apos'", "plain", "&amp;", "tab\tline\nreturn\r\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for v, r in zip(values, df.select(xml_escape(F.col("v")).alias("e")).collect()):
        assert ET.fromstring(f'<a v="{r["e"]}"/>').get("v") == v


def test_every_export_gets_one_route_whatever_the_partitioning(spark):
    inbox = "/in/p"
    docs = [czm(patient_id=str(i), file_reference=f"s{i % 4}.tif").encode() for i in range(24)]
    docs += [b"<broken", b"", b"<Other/>"]
    exports = listing(spark, [(inbox, f"e{i}.xml", d) for i, d in enumerate(docs)])
    exports = exports.unionByName(exports)  # a replayed listing
    images = listing(spark, [(inbox, f"s{i}.tif", scan(seed=i)) for i in range(3)])
    results = []
    for n in (1, 3, 7):
        routed = offline_routes(pair_images(extract_exams(probe_exports(exports.repartition(n))),
                                            latest_images(images.repartition(n))))
        results.append(sorted((r["path"], r["route"], tuple(r["errors"])) for r in routed.collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == len(docs) and {r[1] for r in results[0]} <= {"archive", "error"}


def padded_by_rule(value):
    """The padding rule in plain Python: sign and ASCII digits within 32 bits, at least 7 digits."""
    import re

    if value is None or not re.fullmatch(r"[+-]?[0-9]+", value):
        return None
    number = int(value)
    if not -2**31 <= number < 2**31:
        return None
    return f"{number:07d}"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-2**33, 2**33).map(str),
                          st.integers(0, 10**6).map(lambda n: "+" + str(n)),
                          st.integers(0, 10**6).map(lambda n: "00" + str(n)),
                          st.text(alphabet="0123456789 +-a\n٣", max_size=12)), min_size=1, max_size=20))
def test_padding_matches_the_rule(spark, values):
    from perispark.functions.text import pad_patient_id

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(pad_patient_id(F.col("v"))).collect()]
    assert got == [padded_by_rule(v) for v in values]
