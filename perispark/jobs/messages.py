"""Jobs that render scans and messages, deliver them, and plan the file moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.functions.text import (base_name, encode_base64, patient_placeholder,
                                      strip_fhir_prefix as strip_prefix)
from perispark.jobs.common import DEFAULT_AS_OF, Tables, accepted, online
from perispark.jobs.registry import new_patient_ids
from perispark.operators import delivery, images, render
from perispark.operators.registry import latest_responses
from perispark.operators.route import ARCHIVE, OUTGOING
from perispark.plans.moves import DEFAULT_ARCHIVE_DIR, DEFAULT_ERROR_DIR, DEFAULT_OUTGOING_DIR, moves_of
from perispark.session import cut_lineage, work_dir
from perispark.sources.versions import one_per_version


def decode_scans(spark: SparkSession, folder: str) -> DataFrame:
    """The pixel grid of every scan version."""
    return images.decode_scans(Tables(spark, folder).images)


def convert_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable scan re-encoded as a GIF."""
    return images.convert_images(decode_scans(spark, folder))


def crop_images(spark: SparkSession, folder: str, x: int = render.DEFAULT_CROP[0], y: int = render.DEFAULT_CROP[1],
                w: int = render.DEFAULT_CROP[2], h: int = render.DEFAULT_CROP[3]) -> DataFrame:
    """The region of interest of every decodable scan."""
    return images.crop_images(decode_scans(spark, folder), x, y, w, h)


def thumbnail_images(spark: SparkSession, folder: str, box_w: int = render.DEFAULT_BOX[0],
                     box_h: int = render.DEFAULT_BOX[1]) -> DataFrame:
    """Each non-empty crop scaled into the thumbnail box."""
    return images.thumbnail_images(crop_images(spark, folder), box_w, box_h)


def accepted_with_renditions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return render.with_renditions(accepted(spark, folder, as_of), Tables(spark, folder).images)


def image_renditions(spark: SparkSession, folder: str, geometry=render.DEFAULT_CROP, box=render.DEFAULT_BOX) -> DataFrame:
    """Sizes of the full and thumbnail GIF renditions of every accepted exam's scan.

    ``geometry`` is the crop as x, y, width and height, ``box`` the thumbnail's largest width and height.
    """
    rows = render.with_renditions(accepted(spark, folder), Tables(spark, folder).images, geometry, box)
    return rows.select(
        "path", "mtime", "image_path", "full_width", "full_height", "thumb_width", "thumb_height")


def render_offline_payloads(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The measurement message file of every accepted exam, with a placeholder patient."""
    rows = accepted_with_renditions(spark, folder, as_of)
    return rows.select("path", "mtime", "payload_name", "placeholder",
                       render.study_datetime(F.col("study_date"), F.col("study_time")).alias("study_datetime"),
                       render.measurement_message(F.col("placeholder"), F.col("full_gif"),
                                                  F.col("thumb_gif")).alias("message"))


def online_with_renditions(spark: SparkSession, folder: str, route: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = online(spark, folder, as_of).filter(F.col("route") == route)
    return render.with_renditions(rows, Tables(spark, folder).images)


def measurements(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, include_source: bool = False,
                 eye=None) -> DataFrame:
    rows = online_with_renditions(spark, folder, ARCHIVE, as_of)
    if include_source:
        source = one_per_version(Tables(spark, folder).exports, rows).select("path", "mtime", F.col("content").alias("_source"))
        rows = rows.join(source, ["path", "mtime"], "left")
    message = render.measurement_message(F.col("registry_id"), F.col("full_gif"), F.col("thumb_gif"),
                                         F.col("_source") if include_source else None, eye)
    return rows.select("path", "mtime", "file_name", F.col("registry_id").alias("patient_ref"),
                       render.study_datetime(F.col("study_date"), F.col("study_time")).alias("study_datetime"),
                       message.alias("message"))


def render_measurement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       include_source: bool = False) -> DataFrame:
    """The measurement message of every exam delivered in the online run."""
    return measurements(spark, folder, as_of, include_source).drop("file_name")


def strip_fhir_prefix(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outgoing messages with the ``fhir:`` prefix removed from element names only.

    The input messages carry the prefix on every element name and the text
    ``fhir:eye`` as the eye value, which must survive the stripping.
    """
    prefixed = measurements(spark, folder, as_of, eye=F.lit("fhir:eye")).select(
        "path", "mtime", render.add_fhir_prefix(F.col("message")).alias("message"))
    return prefixed.select("path", "mtime", strip_prefix(F.col("message")).alias("stripped"))


def render_media(spark: SparkSession, folder: str) -> DataFrame:
    """Every scan as a media resource with type, title and base64 data."""
    return render.render_media(Tables(spark, folder).images)


def render_diagnostic_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A diagnostic report per delivered exam: patient subject and its numbered GIF attachments."""
    rows = online_with_renditions(spark, folder, ARCHIVE, as_of)
    base = base_name(F.col("file_name"))

    def attachment(name_suffix: str, gif: str):
        return F.struct(F.lit("image/gif").alias("content_type"), F.concat(base, F.lit(name_suffix)).alias("title"),
                        encode_base64(F.col(gif)).alias("data"))

    attachments = F.filter(F.array(F.when(F.col("full_gif").isNotNull(), attachment(".gif", "full_gif")),
                                   F.when(F.col("thumb_gif").isNotNull(), attachment("-cropped.gif", "thumb_gif"))),
                           lambda a: a.isNotNull())
    return rows.select("path", "mtime", "registry_id", F.size(attachments).alias("n_results"),
                       render.diagnostic_report(F.col("registry_id"), attachments).alias("report"))


def spool_unsent(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Measurement files of parked exams whose registry lookup failed for lack of a connection."""
    rows = online_with_renditions(spark, folder, OUTGOING, as_of).filter(F.col("lookup_status") == -1)
    ph = patient_placeholder(F.col("patient_id"))
    return rows.select("path", "mtime", F.concat(base_name(F.col("file_name")), F.lit(".fmes")).alias("spool_name"),
                       ph.alias("placeholder"),
                       render.measurement_message(ph, F.col("full_gif"), F.col("thumb_gif")).alias("message"))


def file_moves(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, archive_dir: str = DEFAULT_ARCHIVE_DIR,
               error_dir: str = DEFAULT_ERROR_DIR, outgoing_dir: str = DEFAULT_OUTGOING_DIR) -> DataFrame:
    """The moves of every routed export and its image into the archive, error or outgoing folder."""
    return moves_of(online(spark, folder, as_of), Tables(spark, folder).images, archive_dir, error_dir,
                    outgoing_dir).drop("version")


def deliver_measurements(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, transport=None) -> DataFrame:
    """Send every rendered measurement and keep the response of each.

    Without a transport the messages are dropped into a new outbox folder below
    the session's shared checkpoint folder.  The report id, a digest of the
    export's path and mtime, is the idempotency key of each delivery.
    """
    rows = measurements(spark, folder, as_of).withColumn(
        "report_id", F.sha2(F.concat_ws("\u0000", F.col("path"), F.unix_micros("mtime").cast("string")), 256))
    transport = transport or delivery.FolderTransport(work_dir(spark, "outbox"))
    # Stored first: otherwise every action on the result would send all messages again.
    responses = cut_lineage(delivery.deliver(rows, transport, carry=["path", "mtime"]))
    return responses.select("path", "mtime", F.col("key").alias("report_id"), "status", "body", "sent_at")


def write_comms_log(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, transport=None) -> DataFrame:
    """The delivery log rows of every answered delivery: status, body, time and resource type."""
    sent = deliver_measurements(spark, folder, as_of, transport)
    return delivery.comms_log_rows(sent.select(F.col("report_id").alias("key"), "status", "body", "sent_at"))


def fetch_registry_responses(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, transport=None,
                             per_second: float | None = None) -> DataFrame:
    """Registry search responses, once per distinct patient id of exams that reach the lookup.

    With a transport the registry is searched live, at most ``per_second`` times a second.  Without one, the stored
    response table answers: each identifier gets its latest stored response
    at ``as_of``, and an identifier never searched gets status -1.
    """
    ids = new_patient_ids(spark, folder)
    if transport is not None:
        return delivery.fetch_patients(ids, transport, per_second=per_second)
    stored = latest_responses(Tables(spark, folder).patient_feeds, as_of)
    return (ids.join(stored, "identifier", "left")
            .select("identifier", "fetched_at", F.coalesce("status", F.lit(-1)).alias("status"), "body"))
