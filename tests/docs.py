"""Made-up device exports, scans and registry answers for tests.

Every name, identifier and date below is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np

from perispark.functions.tiff import write_tiff

CZM_FIELDS = {
    "family_name": "Testperson", "given_name": "Alex", "patient_id": "1234567", "dob": "1950-01-02",
    "study_date": "2024-05-06", "study_time": "10:11:12.000", "laterality": "L",
    "test_name": "Central 24-2 Threshold Test", "test_strategy": "SITA-Standard",
    "file_reference": "exam.tif",
}


def czm(**over) -> str:
    """A CZM-XML export with a default namespace, decoy elements and the given field values.

    A value of ``None`` leaves the element out.
    """
    f = {**CZM_FIELDS, **over}

    def el(name, key):
        return "" if f[key] is None else f"<{name}>{f[key]}</{name}>"

    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<CZM-XML xmlns="urn:example:czm"><DataSet><CZM_HFA_EMR_IOD>'
        "<Patient_M><patients_name>" + el("family_name", "family_name") + el("given_name", "given_name")
        + "</patients_name>" + el("patient_id", "patient_id") + el("patients_birth_date", "dob")
        + "<patients_sex>O</patients_sex></Patient_M>"
        "<GeneralStudy_M>" + el("study_date", "study_date") + el("study_time", "study_time")
        + "<referring_physician><family_name>Decoy</family_name></referring_physician></GeneralStudy_M>"
        "<GeneralSeries_M>" + el("laterality", "laterality") + "</GeneralSeries_M>"
        "<CZM_HFA_Series_M><test_date>1999-01-01</test_date>" + el("test_name", "test_name")
        + el("test_strategy", "test_strategy") + "</CZM_HFA_Series_M>"
        "<ReferencedImage_M>" + el("file_reference", "file_reference") + "</ReferencedImage_M>"
        "</CZM_HFA_EMR_IOD></DataSet></CZM-XML>\n")


def hfa(pattern="25", strategy="4", image="exam.tif", second_exam=False, **over) -> str:
    """An HFA_EXPORT export with integer test codes."""
    f = {"PATIENT_ID": "7654321", "GIVEN_NAME": "Sam", "LAST_NAME": "Example", "BIRTH_DATE": "1960-03-04",
         "VISIT_DATE": "05/06/2024", "EXAM_TIME": "09:08:07", **over}
    exam = ("<FIELD_EXAM><EXAM_TIME>" + f["EXAM_TIME"] + "</EXAM_TIME><STATIC_TEST><TEST_PATTERN>" + pattern
            + "</TEST_PATTERN><TEST_STRATEGY>" + strategy + "</TEST_STRATEGY></STATIC_TEST>"
            "<DETAIL><SINGLE_EXAM_IMAGE><IMAGE_FILE_NAME>" + image + "</IMAGE_FILE_NAME></SINGLE_EXAM_IMAGE>"
            "</DETAIL></FIELD_EXAM>")
    second = ("<FIELD_EXAM><EXAM_TIME>23:59:59</EXAM_TIME><SINGLE_EXAM_IMAGE><IMAGE_FILE_NAME>other.tif"
              "</IMAGE_FILE_NAME></SINGLE_EXAM_IMAGE></FIELD_EXAM>") if second_exam else ""
    return ("<HFA_EXPORT><PATIENT><PATIENT_ID>" + f["PATIENT_ID"] + "</PATIENT_ID><GIVEN_NAME>" + f["GIVEN_NAME"]
            + "</GIVEN_NAME><LAST_NAME>" + f["LAST_NAME"] + "</LAST_NAME><BIRTH_DATE>" + f["BIRTH_DATE"]
            + "</BIRTH_DATE><STUDY><VISIT_DATE>" + f["VISIT_DATE"] + "</VISIT_DATE><SERIES>" + exam + second
            + "</SERIES></STUDY></PATIENT></HFA_EXPORT>")


def scan(width=64, height=48, seed=1) -> bytes:
    """An uncompressed 8-bit grey TIFF of random pixels."""
    rng = np.random.default_rng(seed)
    return write_tiff(rng.integers(0, 256, size=(height, width), dtype=np.uint8))


T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def listing(spark, files: list[tuple[str, str, bytes]], start: dt.datetime = T0):
    """A listing DataFrame ``path, dir, file_name, mtime, content`` of ``(dir, name, bytes)`` triples.

    Files get mtimes one minute apart in the given order.
    """
    rows = [(f"{d}/{n}", d, n, start + dt.timedelta(minutes=i), c) for i, (d, n, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, dir string, file_name string, mtime timestamp, content binary")


def feed(registry_id: str | None, entries: int = 1) -> str:
    """An Atom search answer with ``entries`` patient entries (none when ``registry_id`` is None)."""
    body = ""
    if registry_id is not None:
        for i in range(entries):
            body += (f"<entry><id>https://registry.invalid/api/Patient/{registry_id}{'' if i == 0 else i}</id>"
                     "<content><Patient xmlns=\"http://hl7.org/fhir\"><identifier><value value=\"1234567\"/>"
                     "</identifier><name><family value=\"Testperson\"/></name><birthDate value=\"1950-01-02\"/>"
                     "<gender><coding><code value=\"U\"/></coding></gender></Patient></content></entry>")
    return f'<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>t</title>{body}</feed>'
