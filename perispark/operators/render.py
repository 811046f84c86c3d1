"""Measurement messages, media and diagnostic report resources, and image renditions.

Messages are built with ``concat`` of XML-escaped values inside whole-stage
code generation.  Scans that an exam claims by path and mtime are decoded and
re-encoded where they are read, in one Arrow-batched pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perispark.functions.gif import crop, encode_gif, fit_size, resize_bilinear
from perispark.functions.text import encode_base64, extension, xml_escape
from perispark.functions.tiff import read_tiff
from perispark.session import cut_lineage
from perispark.sources.versions import one_per_version

MEASUREMENT_ROOT = "MeasurementVisualFieldHumphrey"
MEDIA_SUBJECT = "media/med-1"

# Region of interest on the device printout (x, y, width, height) and the thumbnail box.
DEFAULT_CROP = (1368, 666, 662, 658)
DEFAULT_BOX = (300, 306)

# MIME types of attachments by lower-case file extension.
MIME_TYPES = {".gif": "image/gif", ".tif": "image/tiff", ".tiff": "image/tiff", ".xml": "text/xml"}
DEFAULT_MIME = "application/octet-stream"

RENDITIONS = T.StructType([
    T.StructField("decodable", T.BooleanType(), False),
    T.StructField("full_width", T.IntegerType(), True),
    T.StructField("full_height", T.IntegerType(), True),
    T.StructField("full_gif", T.BinaryType(), True),
    T.StructField("thumb_width", T.IntegerType(), True),
    T.StructField("thumb_height", T.IntegerType(), True),
    T.StructField("thumb_gif", T.BinaryType(), True),
])


def grey_plane(width: int, height: int, channels: int, samples: bytes) -> np.ndarray:
    """The grey plane of decoded samples; colour is reduced with Rec. 601 weights."""
    arr = np.frombuffer(samples, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return arr[:, :, 0]
    rgb = arr[:, :, :3].astype(np.float64)
    return np.rint(rgb @ np.array([0.299, 0.587, 0.114])).clip(0, 255).astype(np.uint8)


def render_one(content, geometry=DEFAULT_CROP, box=DEFAULT_BOX) -> tuple:
    """Full GIF and cropped thumbnail GIF of one scan, or ``(False, None, ...)`` when it does not decode."""
    got = read_tiff(content)
    if got is None:
        return (False, None, None, None, None, None, None)
    width, height, channels, samples = got
    grey = grey_plane(width, height, channels, samples)
    part = crop(grey, *geometry)
    if part.size == 0:
        return (True, width, height, encode_gif(grey), None, None, None)
    tw, th = fit_size(part.shape[1], part.shape[0], *box)
    return (True, width, height, encode_gif(grey), tw, th, encode_gif(resize_bilinear(part, tw, th)))


def renditions(content: Column, geometry=DEFAULT_CROP, box=DEFAULT_BOX) -> Column:
    """Column of :data:`RENDITIONS` for a column of scan bytes."""
    if min(*geometry, *box) < 0:
        raise ValueError("crop geometry and box must be non-negative")

    @F.pandas_udf(RENDITIONS)
    def _render(contents: pd.Series) -> pd.DataFrame:
        rows = [render_one(c, geometry, box) for c in contents]
        frame = pd.DataFrame.from_records(rows, columns=[f.name for f in RENDITIONS.fields])
        frame["decodable"] = frame["decodable"].astype(bool)
        for n in ("full_width", "full_height", "thumb_width", "thumb_height"):
            frame[n] = pd.array(frame[n], dtype="Int32")
        return frame

    return _render.asNondeterministic()(content)


def with_renditions(exams: DataFrame, images: DataFrame, geometry=DEFAULT_CROP, box=DEFAULT_BOX) -> DataFrame:
    """``exams`` with the renditions of their paired image (``image_path, image_mtime``) attached.

    The exams, which carry no file bytes, are stored first, since they say which scans
    are read at all.  Those are rendered where they are read, each once, and only the
    renditions meet the exams.  Exams without a paired scan get null renditions.
    """
    exams = cut_lineage(exams)
    claimed = exams.where("image_path IS NOT NULL").select(F.col("image_path").alias("path"), F.col("image_mtime").alias("mtime"))
    scans = one_per_version(images, claimed, spread=True).select(
        F.col("path").alias("image_path"), F.col("mtime").alias("image_mtime"), renditions(F.col("content"), geometry, box).alias("_r"))
    rendered = exams.join(scans, ["image_path", "image_mtime"], "left")
    return rendered.select(*[c for c in rendered.columns if c != "_r"],
                           *[F.col("_r")[f.name].alias(f.name) for f in RENDITIONS.fields if f.name != "decodable"])


def element(name: str, value: Column, attrs: str = "", escape: bool = True) -> Column:
    """``<name attrs value="..."/>`` with the value XML-escaped; an empty value for null.

    Base64 text uses only letters, digits, ``+``, ``/`` and ``=``, so it is
    written without escaping.
    """
    text = xml_escape(value) if escape else value
    return F.concat(F.lit(f"<{name}{attrs} value=\""), F.coalesce(text, F.lit("")), F.lit("\"/>"))


def study_datetime(study_date: Column, study_time: Column) -> Column:
    """The study date, one space and the study time, verbatim."""
    return F.concat_ws(" ", F.coalesce(study_date, F.lit("")), F.coalesce(study_time, F.lit("")))


def measurement_message(patient_ref: Column, full_gif: Column, thumb_gif: Column,
                        source: Column | None = None, eye: Column | None = None) -> Column:
    """The measurement message of one exam, with base64 GIFs and optionally the source XML."""
    parts = [
        F.lit(f"<{MEASUREMENT_ROOT}>"),
        element("patient_id", patient_ref),
        element("study_datetime", study_datetime(F.col("study_date"), F.col("study_time"))),
        element("eye", F.col("eye") if eye is None else eye),
        element("file_reference", F.col("file_reference")),
        element("pattern", F.col("test_name")),
        element("strategy", F.col("test_type")),
        element("image_scan_data", encode_base64(full_gif), ' contentType="text/html"', escape=False),
        element("image_scan_crop_data", encode_base64(thumb_gif), escape=False),
    ]
    if source is not None:
        parts.append(element("xml_file_data", encode_base64(source), escape=False))
    parts.append(F.lit(f"</{MEASUREMENT_ROOT}>"))
    return F.concat(*parts)


def add_fhir_prefix(message: Column, prefix: str = "fhir:") -> Column:
    """Prefix every element name of start and end tags with ``prefix``."""
    return F.regexp_replace(message, r"<(/?)([A-Za-z_])", "<$1" + prefix + "$2")


def content_type(file_name: Column) -> Column:
    """MIME type from the file extension, ignoring case."""
    ext = extension(file_name)
    out = F.lit(DEFAULT_MIME)
    for suffix, mime in reversed(list(MIME_TYPES.items())):
        out = F.when(ext == suffix, F.lit(mime)).otherwise(out)
    return out


def render_media(images: DataFrame) -> DataFrame:
    """Each scan as a media resource: subject, MIME type, title and base64 data."""
    return (one_per_version(images)
            .select("path", "mtime", F.lit(MEDIA_SUBJECT).alias("subject"),
                    content_type(F.col("file_name")).alias("content_type"),
                    F.col("file_name").alias("title"), encode_base64(F.col("content")).alias("data")))


def diagnostic_report(registry_id: Column, attachments: Column) -> Column:
    """A diagnostic report resource for one exam.

    ``attachments`` is an array of ``struct(content_type, title, data)``.  The
    subject is ``patient/pat-<registry id>``; every attachment becomes a result
    reference ``#r<i>`` and a contained observation ``r<i>``, counting from 1.
    The report's image links to the scan's media resource.
    """
    def contained(a, i):
        return F.concat(F.lit('<contained><Observation id="r'), (i + 1).cast("string"),
                        F.lit('"><valueAttachment><contentType value="'), xml_escape(a["content_type"]),
                        F.lit('"/><data value="'), a["data"], F.lit('"/><title value="'),
                        xml_escape(a["title"]), F.lit('"/></valueAttachment></Observation></contained>'))

    def result(_a, i):
        return F.concat(F.lit('<result><reference value="#r'), (i + 1).cast("string"), F.lit('"/></result>'))

    return F.concat(
        F.lit("<DiagnosticReport>"),
        F.array_join(F.transform(attachments, contained), ""),
        F.lit('<subject><reference value="patient/pat-'), F.coalesce(registry_id, F.lit("")), F.lit('"/></subject>'),
        F.array_join(F.transform(attachments, result), ""),
        F.lit(f'<image><link><reference value="{MEDIA_SUBJECT}"/></link></image>'),
        F.lit("</DiagnosticReport>"))
