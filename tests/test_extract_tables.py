"""Extraction over the given export tables agrees with Spark's XPath on every well-formed document."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perispark.jobs import intake

CZM = "/CZM-XML/DataSet/CZM_HFA_EMR_IOD/"
HFA = "/HFA_EXPORT/PATIENT/"
EXAM = HFA + "STUDY/SERIES/FIELD_EXAM/"
CZM_PATHS = {"patient_id": "Patient_M/patient_id", "first_name": "Patient_M/patients_name/given_name",
             "last_name": "Patient_M/patients_name/family_name", "dob": "Patient_M/patients_birth_date",
             "study_date": "GeneralStudy_M/study_date", "study_time": "GeneralStudy_M/study_time",
             "eye": "GeneralSeries_M/laterality", "test_name": "CZM_HFA_Series_M/test_name",
             "test_type": "CZM_HFA_Series_M/test_strategy", "file_reference": "ReferencedImage_M/file_reference"}
HFA_PATHS = {"patient_id": HFA + "PATIENT_ID", "first_name": HFA + "GIVEN_NAME", "last_name": HFA + "LAST_NAME",
             "dob": HFA + "BIRTH_DATE", "study_date": HFA + "STUDY/VISIT_DATE", "study_time": EXAM + "EXAM_TIME",
             "pattern_code": EXAM + "STATIC_TEST/TEST_PATTERN", "strategy_code": EXAM + "STATIC_TEST/TEST_STRATEGY",
             "file_reference": EXAM + "/IMAGE_FILE_NAME"}


@F.pandas_udf(T.StringType())
def as_text(content: pd.Series) -> pd.Series:
    """Decode documents by their declared encoding after a leading BOM, dropping the declaration."""
    out = []
    for data in content:
        raw = bytes(data)
        if raw.startswith(b"\xef\xbb\xbf"):
            raw = raw[3:]
        found = re.search(r"encoding=[\"']([A-Za-z0-9._-]+)[\"']", raw[:200].decode("latin-1"))
        try:
            text = raw.decode(found.group(1) if found else "utf-8")
        except (UnicodeDecodeError, LookupError):
            text = None
        out.append(None if text is None else re.sub(r"\A<\?xml[^>]*\?>", "", text))
    return pd.Series(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_match_spark_xpath(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    ok = intake.check_wellformed(spark, folder).filter("wellformed").select("path", "mtime", "root")
    docs = (spark.read.parquet(f"{folder}/exports.parquet").dropDuplicates(["path", "mtime"])
            .join(ok, ["path", "mtime"]).withColumn("xml", as_text("content")))
    for root, paths, job in (("CZM-XML", {c: CZM + p for c, p in CZM_PATHS.items()}, intake.extract_czm),
                             ("HFA_EXPORT", HFA_PATHS, intake.extract_hfa)):
        want = docs.filter(F.col("root") == root).select(
            "path", "mtime", *[F.xpath_string("xml", F.lit(p)).alias(c) for c, p in paths.items()])
        got = job(spark, folder).select("path", "mtime", *paths)
        diff = want.exceptAll(got).union(got.exceptAll(want))
        assert want.count() == got.count() and diff.count() == 0, diff.limit(5).collect()
