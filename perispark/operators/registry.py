"""Patient registry: search responses reduced to one answer per identifier, and matching.

A registry search answers with an Atom feed whose first entry is the patient.
Responses are reduced per identifier with a partially aggregated ``max`` over
``fetched_at`` before any body is parsed, so only the chosen answer of each
identifier is parsed and repeated or replayed responses cost one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perispark.functions import codes
from perispark.functions.text import pad_patient_id, utc_timestamp
from perispark.functions.xmlprobe import XmlSpec, probe_xml
from perispark.operators.extract import CZM, HFA
from perispark.operators.joins import DEFAULT_SALTS, copy_per_salt, salted_lookup

FEED_ROOT = "feed"
_ENTRY = "/feed/entry[1]"
_PATIENT = _ENTRY + "/content/Patient/"

# What is read from a registry answer: the first entry's id and demographics,
# and the number of entries.
FEED_SPEC = XmlSpec(
    fields={FEED_ROOT: (
        ("entry_id", _ENTRY + "/id"),
        ("hospital_number", _PATIENT + "identifier/value/@value"),
        ("family_name", _PATIENT + "name/family/@value"),
        ("birth_date", _PATIENT + "birthDate/@value"),
        ("gender", _PATIENT + "gender/coding/code/@value"),
    )},
    counts=(("entries", "/feed/entry"),),
)

OUTCOME_SPEC = XmlSpec(fields={"OperationOutcome": (
    ("details", "/OperationOutcome/issue[1]/details/@value"),)})


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def with_feed_facts(responses: DataFrame) -> DataFrame:
    """Adds the probe struct ``f`` of ``body`` and ``is_feed, entries, known, registry_id``.

    The body is parsed once into ``f``; the other columns read that column.
    """
    parsed = responses.withColumn("f", probe_xml(FEED_SPEC, F.col("body")))
    f = F.col("f")
    is_feed = f["wellformed"] & (f["root"] == FEED_ROOT)
    known = F.coalesce((F.col("status") == 200) & is_feed & (f["entries"] >= 1), F.lit(False))
    return (parsed.withColumn("is_feed", is_feed)
            .withColumn("entries", F.when(F.col("is_feed"), f["entries"]))
            .withColumn("known", known)
            .withColumn("registry_id", F.when(F.col("known"), _trim_space(F.substring_index(f["entry_id"], "/", -1)))))


def latest_responses(feeds: DataFrame, as_of=None) -> DataFrame:
    """Per identifier, the last response fetched at or before ``as_of``."""
    if as_of is not None:
        feeds = feeds.filter(F.col("fetched_at") <= utc_timestamp(as_of))
    return (feeds.groupBy("identifier")
            .agg(F.max(F.struct("fetched_at", "status", "body")).alias("r"))
            .select("identifier", "r.fetched_at", "r.status", "r.body"))


def patient_registry(feeds: DataFrame, as_of=None, with_body: bool = False) -> DataFrame:
    """One answer per identifier: ``identifier, fetched_at, status, known, registry_id, entries``."""
    latest = latest_responses(feeds, as_of)
    parsed = with_feed_facts(latest.select("identifier", "fetched_at", "status", "body"))
    cols = ["identifier", "fetched_at", "status", "known", "registry_id", "entries"]
    if with_body:
        cols += ["f"]
    return parsed.select(*cols)


def patient_demographics(registry_with_body: DataFrame) -> DataFrame:
    """Identifier, family name, birth date and gender from the first entry of known answers."""
    f = F.col("f")

    def empty_to_null(c: Column) -> Column:
        return F.when(c != F.lit(""), c)

    return (registry_with_body.filter(F.col("known"))
            .select("identifier",
                    empty_to_null(f["hospital_number"]).alias("hospital_number"),
                    empty_to_null(f["family_name"]).alias("family_name"),
                    empty_to_null(f["birth_date"]).alias("birth_date"),
                    empty_to_null(f["gender"]).alias("gender")))


def match_registry(paired: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join each exam to the registry answer for its raw ``patient_id``.

    ``registry`` holds one answer per identifier.  The join is salted by the
    export path, so the demonstration patient, a tenth of all exams, is spread
    over several tasks.  Adds ``_known``, ``_rid`` and ``_status`` of the answer.
    """
    reg = registry.select(F.col("identifier").alias("_id"), F.col("known").alias("_known"),
                          F.col("registry_id").alias("_rid"), F.col("status").alias("_status"))
    return salted_lookup(paired, reg, ["patient_id"], ["_id"], ["path", "mtime"], "left").drop("_id")


def match_patients(paired: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve exams with an image to a registry answer by the raw ``patient_id``.

    Names and birth dates are not used.  ``registry_id`` is the answer's id
    zero-padded to at least seven digits, null unless the patient is known.
    """
    eligible = paired.filter(F.col("has_image") & F.col("dialect").isin(CZM, HFA))
    joined = match_registry(eligible, registry)
    known = F.coalesce(F.col("_known"), F.lit(False))
    return (joined.withColumn("known", known)
            .withColumn("registry_id", F.when(known, pad_patient_id(F.col("_rid"))))
            .drop("_known", "_rid", "_status"))


def check_demographics(paired: DataFrame, registry_with_body: DataFrame) -> DataFrame:
    """``path, mtime, code`` of exams with a known patient: 16 when the birth date differs, else 15 when the surname does."""
    answers = patient_demographics(registry_with_body).select(F.col("identifier").alias("_ident"), "family_name", "birth_date")
    exams = paired.filter(F.col("has_image") & F.col("dialect").isin(CZM, HFA))
    joined = salted_lookup(exams, answers, ["patient_id"], ["_ident"], ["path", "mtime"], "inner")
    code = (F.when(F.col("birth_date").isNotNull() & ~F.col("birth_date").eqNullSafe(F.col("dob")), F.lit(codes.DOB_DIFFERS))
            .when(F.col("family_name").isNotNull() & ~F.col("family_name").eqNullSafe(F.col("last_name")),
                  F.lit(codes.SURNAME_DIFFERS)))
    return joined.select("path", "mtime", code.alias("code"))


def parse_outcome(comms: DataFrame) -> DataFrame:
    """The first issue's details of an OperationOutcome answer to a created message."""
    parsed = comms.select("id", "field_report_id", "return_code",
                          probe_xml(OUTCOME_SPEC, F.col("result")).alias("o"))
    o = F.col("o")
    return parsed.select(
        "id", "field_report_id", "return_code",
        F.when((F.col("return_code") == 201) & o["wellformed"] & (o["root"] == "OperationOutcome")
               & (o["details"] != F.lit("")), o["details"]).alias("details"))


def answer_facts(feeds: DataFrame) -> DataFrame:
    """Every distinct response parsed: ``identifier, fetched_at, status, known, registry_id, entries``."""
    distinct = feeds.dropDuplicates(["identifier", "fetched_at"])
    return with_feed_facts(distinct.select("identifier", "fetched_at", "status", "body")) \
        .select("identifier", "fetched_at", "status", "known", "registry_id", "entries", "is_feed")


def answer_intervals(feeds: DataFrame) -> DataFrame:
    """The registry's answer per identifier as time intervals ``[valid_from, valid_to)``.

    Consecutive responses with the same ``(known, registry_id)`` are merged, so
    an identifier searched many times still has only as many intervals as its
    answer changed.  A leading interval from the beginning of time with
    ``known`` false stands for "not searched yet".  ``next_known_at`` is the
    start of the first known interval at or after the end of this one.
    """
    facts = answer_facts(feeds).select("identifier", "fetched_at", "status", "known", "registry_id")
    by_time = Window.partitionBy("identifier").orderBy("fetched_at")
    state = F.struct("known", "registry_id", "status")
    changed = facts.withColumn("_prev", F.lag(state).over(by_time)).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(state))
    head = F.struct(F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("known"),
                    F.lit(None).cast("string").alias("registry_id"), F.lit(None).cast("int").alias("status"))
    here = F.struct(F.col("fetched_at").alias("valid_from"), "known", "registry_id", "status")
    # The first change of each identifier also emits the "not searched yet" interval.
    rows = F.when(F.col("_prev").isNull(), F.array(head, here)).otherwise(F.array(here))
    intervals = changed.select("identifier", F.explode(rows).alias("_i")).select("identifier", "_i.*")
    order = Window.partitionBy("identifier").orderBy(F.col("valid_from").asc_nulls_first())
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return (intervals
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("next_known_at", F.min(F.when(F.col("known"), F.col("valid_from"))).over(later))
            .withColumn("next_known_id", F.min_by(F.when(F.col("known"), F.col("registry_id")),
                                                  F.when(F.col("known"), F.col("valid_from"))).over(later)))


def answer_at(rows: DataFrame, intervals: DataFrame, key: str, at: str, salt_from: list[str]) -> DataFrame:
    """As-of lookup: the registry answer for ``key`` valid at time ``at`` of each row.

    The join is salted on the key and bounded by the interval, so each row meets
    only the few intervals of its own identifier and keeps exactly one.  Adds
    ``_known``, ``_rid``, ``_status``, ``_next_known_at`` and ``_next_known_id``;
    rows whose identifier was never searched get ``_known`` null.
    """
    iv = intervals.select(F.col("identifier").alias("_id"), F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"), F.col("known").alias("_known"),
                          F.col("registry_id").alias("_rid"), F.col("status").alias("_status"),
                          F.col("next_known_at").alias("_next_known_at"),
                          F.col("next_known_id").alias("_next_known_id"))
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(DEFAULT_SALTS)).cast("int"))
    salted_iv = copy_per_salt(iv)
    cond = ((salted_rows[key] == salted_iv["_id"]) & (salted_rows["_salt"] == salted_iv["_salt"])
            & (salted_iv["_from"].isNull() | (salted_iv["_from"] <= salted_rows[at]))
            & (salted_iv["_to"].isNull() | (salted_rows[at] < salted_iv["_to"])))
    return (salted_rows.join(salted_iv, cond, "left")
            .drop(salted_rows["_salt"]).drop(salted_iv["_salt"]).drop("_id", "_from", "_to"))
