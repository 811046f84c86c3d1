"""Column functions, code lists and image helpers."""

from __future__ import annotations

import base64
import struct

import numpy as np
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import encode_base64, pad_patient_id, patient_placeholder, strip_fhir_prefix
from perispark.functions.tiff import is_complete_tiff, read_tiff
from perispark.operators.render import add_fhir_prefix


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pad_patient_id(spark):
    values = ["123", "00123", "123456789", "-5", "+5", "", "12a", " 12", "12\n", "2147483648", None]
    assert one_column(spark, values, pad_patient_id) == [
        "0000123", "0000123", "123456789", "-000005", "0000005", None, None, None, None, None, None]
    assert one_column(spark, ["12345"], patient_placeholder) == ["__OE_PATIENT_ID_0012345__"]


def test_decode_codes(spark):
    got = one_column(spark, ["25", "025", "+10", "84", "3", "24-2", " 25 ", "", "n/a"], codes.decode_pattern)
    assert got == ["Central 24-2 Threshold Test", "Central 24-2 Threshold Test", "10-2", "Custom Threshold Test",
                   None, None, None, None, None]
    assert one_column(spark, ["4", "8", "3"], codes.decode_strategy) == ["SITA-Standard", "Quantify Defects", None]


def test_backoff_delay(spark):
    got = one_column(spark, [0, 1, 2, 8, 9, 40], codes.backoff_delay, "int")
    assert got == [None, 5, 10, 960, 86400, 86400]


def test_base64_round_trip(spark):
    blobs = [b"", b"x", bytes(range(256)) * 3]
    got = one_column(spark, blobs, encode_base64, "binary")
    assert all("\n" not in g and "\r" not in g and base64.b64decode(g) == b for g, b in zip(got, blobs))


def test_packed_tiff_strips():
    """Each strip is packed on its own; one that ends early leaves no whole scan."""
    pixels = np.array([[7] * 130, list(range(130)), [0] * 65 + [255] * 65], dtype=np.uint8)
    first = bytes([129, 7, 128, 255, 7]) + bytes([127, *range(128), 1, 128, 129])
    second = bytes([192, 0, 192, 255])

    def packed(last: bytes) -> bytes:
        entries = [(256, 130), (257, 3), (258, 8), (259, 32773), (262, 1), (273, 8), (278, 2), (279, 16)]
        ifd = struct.pack("<H", 8) + b"".join(
            struct.pack("<HHII", tag, 4, 2 if tag in (273, 279) else 1, value) for tag, value in entries) + bytes(4)
        start = 24 + len(ifd)
        places = struct.pack("<IIII", start, start + len(first), len(first), len(last))
        return b"II*\0" + struct.pack("<I", 24) + places + ifd + first + last

    assert read_tiff(packed(second)) == (130, 3, 1, pixels.tobytes()) and is_complete_tiff(packed(second))
    for short in (second[:2], second[:3], b""):
        assert read_tiff(packed(short)) is None and not is_complete_tiff(packed(short))


def test_strip_fhir_prefix_law(spark):
    message = ('<MeasurementVisualFieldHumphrey><patient_id value="1"/><eye value="fhir:eye"/>'
               '<x a="fhir:a">fhir:text</x></MeasurementVisualFieldHumphrey>')
    prefixed = one_column(spark, [message], add_fhir_prefix)[0]
    assert prefixed.startswith("<fhir:MeasurementVisualFieldHumphrey><fhir:patient_id")
    assert one_column(spark, [prefixed], strip_fhir_prefix) == [message]


def test_scan_check_agrees_with_decoding(data_root):
    import pyarrow.parquet as pq


    for scale in ("sf0.01", "odd"):
        contents = pq.read_table(f"{data_root}/{scale}/images.parquet", columns=["content"]).column(0).to_pylist()
        assert any(read_tiff(c) is None for c in contents)
        assert all(is_complete_tiff(c) == (read_tiff(c) is not None) for c in contents)
