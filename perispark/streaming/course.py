"""The online operation as two streams with keyed state: exams meet their scans, then follow their course.

The first stream keeps each exam until its scan arrives, keyed by folder and scan name.  The second
keeps the registry's answers and the parked exams of each patient identifier, with a timer for
the next retry.  What happens to an exam is written once as events: error rows, answers of the
receiver and routes.  Both streams go on from their checkpoints.

Time is a clock of its own, in event time.  Exports, scans and answers may come in any order and late;
the clock stands still while they are read.  Then it is moved on by :meth:`OnlineCourse.advance`,
which lets the timers run, and each exam takes the course that the facts known by then give it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from perispark.functions import codes
from perispark.functions.text import is_blank, pad_patient_id
from perispark.operators.extract import CZM, EXAM_SPEC, HFA, export_files, extract_exams
from perispark.operators.pair import add_code, tiff_decodable
from perispark.operators.registry import with_feed_facts
from perispark.operators.route import ARCHIVE, ERROR, OUTGOING, blocking
from perispark.functions.xmlprobe import probe_xml
from perispark.plans.store import read_stored

MINUTE = 60_000_000
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Groups that the exams of one identifier are spread over; its answers go to each.
SALTS = 16

PAIRED = "path string, micros long, exam string, image_path string"
EVENTS = ("path string, micros long, kind string, at long, code int, times long, route string, registry_id string")

# Of an exam and the number of the attempt, the receiver's HTTP status.
Send = Callable[["Course", int], int]


@dataclass
class Course:
    """One exam on its way: its codes, how often it was sent, and when it was last looked at (None before it arrives)."""

    path: str
    arrived: int
    errors: list[int]
    blocked: bool
    replies: list[int] = field(default_factory=list)
    checked: int | None = None
    n_errors: int = 0
    n_sent: int = 0
    done: bool = False

    def next_due(self) -> int:
        """The next whole minute at which the exam is looked at."""
        if self.checked is None:
            return self.arrived
        wait = codes.BACKOFF_SECONDS[min(self.n_errors, len(codes.BACKOFF_SECONDS)) - 1]
        least = max(self.checked + 1, self.arrived + (wait + 1) * 1_000_000)
        return -(-least // MINUTE) * MINUTE


def recorded_reply(course: Course, attempt: int) -> int:
    """The answer recorded for an attempt; 201 beyond those."""
    return course.replies[attempt - 1] if attempt <= len(course.replies) else 201


def follow(course: Course, answers: list[tuple[int, bool, str | None]], until: int, send: Send = recorded_reply) -> Iterator[tuple]:
    """Take an exam as far as time ``until`` and give its events as ``kind, at, code, times, route, registry_id``.

    ``answers`` are the registry's, by time.  Times are microseconds.  An unknown patient or a refused
    delivery adds an error row with code 13 and parks the exam.
    """
    times = [a[0] for a in answers]

    def failed(at: int, n: int = 1) -> tuple:
        course.n_errors += n
        return "error", at, codes.PATIENT_UNKNOWN, n, None, None

    def settled(at: int, route: str, registry_id: str | None = None) -> tuple:
        course.done = route != OUTGOING
        return "route", at, None, None, route, registry_id

    while not course.done and (at := course.next_due()) <= until:
        arriving, course.checked = course.checked is None, at
        known, registry_id = answers[k - 1][1:] if (k := bisect_right(times, at)) else (False, None)
        if arriving:
            course.n_errors = len(course.errors)
            yield from (("error", at, code, 1, None, None) for code in course.errors)
        if arriving and course.blocked or known and course.errors:
            yield settled(at, ERROR)
            continue
        if known:
            course.n_sent += 1
            status = send(course, course.n_sent)
            yield "answer", at, status, None, None, None
            if 200 <= status <= 299:
                yield settled(at, ARCHIVE, registry_id)
                continue
            yield failed(at)
        elif course.n_errors < len(codes.BACKOFF_SECONDS) or arriving:
            yield failed(at)
        else:
            # The wait grows no more: until the patient is known, each minute adds a row.
            learned = next((a[0] for a in answers[k:] if a[1]), until + MINUTE)
            course.checked = max(at, min(-(-learned // MINUTE) * MINUTE - MINUTE, until // MINUTE * MINUTE))
            yield failed(at, (course.checked - at) // MINUTE + 1)
        if arriving:
            yield settled(at, OUTGOING)


class MeetScans(StatefulProcessor):
    """Per folder and scan name: exams leave with their scan, or without one when their time is over."""

    def __init__(self, patience_s: float):
        self.patience_s = patience_s

    def init(self, handle) -> None:
        self.handle = handle
        self.scan = handle.getValueState("scan", "image_path string")
        self.exams = handle.getMapState("exams", "path string, micros long", "exam string, waits boolean")

    def _leave(self, key: tuple, exam: str, image_path: str | None) -> Row:
        self.exams.updateValue(key, (None, False))
        return Row(path=key[0], micros=key[1], exam=exam, image_path=image_path)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived = []
        for row in rows:
            if row.exam is None and row.path is not None:
                self.scan.update((row.path,))
            elif row.exam is not None and not self.exams.containsKey((row.path, row.micros)):
                self.exams.updateValue((row.path, row.micros), (row.exam, True))
                arrived.append(row)
        found = self.scan.get()
        if found:
            for exam_key, (exam, waits) in list(self.exams.iterator()):
                if waits:
                    yield self._leave(tuple(exam_key), exam, found[0])
        else:
            for row in arrived:
                if row.can_wait:
                    self.handle.registerTimer(max(row.micros // 1000 + int(self.patience_s * 1000), timerValues.getCurrentWatermarkInMs() + 10))
                else:
                    yield self._leave((row.path, row.micros), row.exam, None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        over = timerValues.getCurrentWatermarkInMs() - self.patience_s * 1000
        for exam_key, (exam, waits) in list(self.exams.iterator()):
            if waits and exam_key[1] // 1000 <= over:
                yield self._leave(tuple(exam_key), exam, None)

    def close(self) -> None:
        pass


class FollowExams(StatefulProcessor):
    """Per patient identifier: the registry's answers and the exams under way, with a timer for the next one due."""

    FIELDS = "errors array<int>, blocked boolean, replies array<int>, checked long, n_errors long, n_sent long, done boolean"

    def __init__(self, send: Send):
        self.send = send

    def init(self, handle) -> None:
        self.handle = handle
        self.answers = handle.getMapState("answers", "at long", "known boolean, registry_id string")
        self.exams = handle.getMapState("exams", "path string, micros long", self.FIELDS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in rows:
            if row.micros is None:
                continue
            if row.path is None:
                self.answers.updateValue((row.micros,), (row.known, row.registry_id))
            elif not self.exams.containsKey((row.path, row.micros)):
                self.exams.updateValue((row.path, row.micros), (row.errors, row.blocked, row.replies, None, 0, 0, False))
        # The clock's own row brings nothing.  All facts are in before anything is decided: the timer runs once the clock moves on.
        self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 10)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now, due = timerValues.getCurrentWatermarkInMs(), []
        answers = sorted((k[0], *v) for k, v in self.answers.iterator())
        for exam_key, state in list(self.exams.iterator()):
            course = Course(exam_key[0], exam_key[1], list(state[0]), state[1], list(state[2] or ()), *state[3:])
            if course.done or course.next_due() > now * 1000:
                due += [] if course.done else [course.next_due()]
                continue
            for kind, at, code, times, route, registry_id in follow(course, answers, now * 1000, self.send):
                yield Row(path=course.path, micros=course.arrived, kind=kind, at=at, code=code, times=times, route=route, registry_id=registry_id)
            self.exams.updateValue(tuple(exam_key), (course.errors, course.blocked, course.replies, course.checked,
                                                     course.n_errors, course.n_sent, course.done))
            due += [] if course.done else [course.next_due()]
        if due:
            self.handle.registerTimer(max(-(-min(due) // 1000), now + 1))

    def close(self) -> None:
        pass


@contextmanager
def _state_in_rocksdb(spark: SparkSession):
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, before) if before else spark.conf.unset(PROVIDER_CONF)


class OnlineCourse:
    """The two streams over arriving ``exports``, ``images`` and ``feeds``, with their tables below ``store``.

    ``replies`` may hold recorded answers of the receiver (``path, mtime, replies``); ``send`` delivers
    instead, from within a task, and must take a repeated attempt of an exam for the same message.
    """

    def __init__(self, spark: SparkSession, store: str, exports: DataFrame, images: DataFrame, feeds: DataFrame,
                 replies: DataFrame | None = None, send: Send = recorded_reply, patience_s: float = 0.0,
                 id_pattern: str = codes.DEFAULT_ID_PATTERN):
        self.spark, self.store, self.send, self.patience_s, self.id_pattern = spark, store.rstrip("/"), send, patience_s, id_pattern
        self.exports, self.images, self.feeds, self.replies = exports, images, feeds, replies

    def advance(self, end: dt.datetime) -> None:
        """Read all that has arrived and move the clock on to ``end``, a UTC time in whole seconds."""
        self._run("paired", self._meetings, MeetScans(self.patience_s), PAIRED, end)
        self._run("events", self._courses, FollowExams(self.send), EVENTS, end)

    def _run(self, table: str, facts: Callable[[], DataFrame], processor: StatefulProcessor, schema: str, end: dt.datetime) -> None:
        ticks, ms = f"{self.store}/{table}-clock", int(end.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000
        past = read_stored(self.spark, ticks)
        before = -1 if past is None else past.agg(F.max("ms")).first()[0]
        if past is None:
            self.spark.range(1).select(F.lit(-1).cast("long").alias("ms")).coalesce(1).write.parquet(ticks)

        def run() -> None:
            known = facts()
            keys = [c for c in known.columns if c.startswith("key")]
            # What is read now lies just behind the clock, so it neither counts as late nor moves the clock.
            here = known.withColumn("seen", F.timestamp_millis(F.lit(max(before, 0) + 2)))
            clock = self.spark.readStream.schema("ms long").parquet(ticks).select(
                *[F.lit("0" if f.name in keys else None).cast(f.dataType).alias(f.name) for f in known.schema],
                F.timestamp_millis(F.col("ms") + 1).alias("seen"))
            out = (here.unionByName(clock).withWatermark("seen", "1 millisecond").groupBy(*keys)
                   .transformWithState(processor, schema, "Append", "EventTime"))
            (out.writeStream.format("parquet").option("path", f"{self.store}/{table}")
             .option("checkpointLocation", f"{self.store}/{table}-checkpoint").trigger(availableNow=True).start().awaitTermination())
        with _state_in_rocksdb(self.spark):
            run()
            if ms > before:
                self.spark.range(1).select(F.lit(ms).alias("ms")).coalesce(1).write.mode("append").parquet(ticks)
                run()

    def _meetings(self) -> DataFrame:
        """Exams and scans, keyed by folder and scan name."""
        probed = export_files(self.exports).select("path", "mtime", "dir", "file_name", probe_xml(EXAM_SPEC, "content").alias("x"))
        exams = extract_exams(probed, self.id_pattern)
        can_wait = F.coalesce(F.col("dialect").isin(CZM, HFA), F.lit(False)) & ~is_blank(F.col("file_reference"))
        scans = self.images.select("path", "dir", "file_name", tiff_decodable.asNondeterministic()(F.col("content")).alias("ok")).where("ok")
        return exams.select(
            F.col("dir").alias("key_dir"), F.when(can_wait, F.col("file_reference")).otherwise(F.col("path")).alias("key_name"), "path",
            F.unix_micros("mtime").alias("micros"), can_wait.alias("can_wait"), F.to_json(F.struct(*self._exam_fields(exams))).alias("exam")
        ).unionByName(scans.select(F.col("dir").alias("key_dir"), F.col("file_name").alias("key_name"), "path"), allowMissingColumns=True)

    @staticmethod
    def _exam_fields(exams: DataFrame) -> list[str]:
        return [c for c in exams.columns if c not in ("path", "mtime")]

    def _exams(self, paired: DataFrame) -> DataFrame:
        """Rows of the first stream as exams with ``image_path`` and their final errors."""
        empty = self.spark.createDataFrame([], "path string, mtime timestamp, dir string, file_name string, content binary")
        like = extract_exams(empty.select("path", "mtime", "dir", "file_name", probe_xml(EXAM_SPEC, "content").alias("x")))
        exam = F.from_json("exam", like.select(*self._exam_fields(like)).schema)
        rows = paired.withColumn("e", exam).select("path", "micros", "image_path", "e.*")
        lacks_scan = F.coalesce(F.col("dialect").isin(CZM, HFA), F.lit(False)) & F.col("image_path").isNull()
        return rows.withColumn("errors", F.when(lacks_scan, add_code(F.col("errors"), codes.MISSING_IMAGE)).otherwise(F.col("errors")))

    def _courses(self) -> DataFrame:
        """Exams and registry answers, keyed by patient identifier."""
        exams = self._exams(self.spark.readStream.schema(PAIRED).parquet(f"{self.store}/paired"))
        if self.replies is not None:
            given = self.replies.select("path", F.unix_micros("mtime").alias("micros"), "replies")
            exams = exams.join(given, ["path", "micros"], "left")
        else:
            exams = exams.withColumn("replies", F.lit(None).cast("array<int>"))
        salt = F.pmod(F.xxhash64("path", "micros"), F.lit(SALTS)).cast("int")
        answers = with_feed_facts(self.feeds).select(
            F.col("identifier").alias("key"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("key_salt"),
            F.unix_micros("fetched_at").alias("micros"), "known", "registry_id")
        return exams.select(F.coalesce("patient_id", F.lit("")).alias("key"), salt.alias("key_salt"), "path", "micros", "errors",
                            blocking(F.col("errors")).alias("blocked"), "replies").unionByName(answers, allowMissingColumns=True)

    def reports(self) -> DataFrame:
        """One report per exam, as it was paired."""
        return self._exams(self.spark.read.schema(PAIRED).parquet(f"{self.store}/paired")).withColumn(
            "mtime", F.timestamp_micros("micros")).drop("micros")

    def events(self) -> DataFrame:
        """All events, in the order of ``at`` within an exam; an error row with ``times`` stands for one row a minute from ``at`` on."""
        return self.spark.read.schema(EVENTS).parquet(f"{self.store}/events").select(
            "path", F.timestamp_micros("micros").alias("mtime"), "kind", F.timestamp_micros("at").alias("at"), "code", "times", "route",
            pad_patient_id(F.col("registry_id")).alias("registry_id"))

    def error_rows(self) -> DataFrame:
        """Every error row of every exam, with the time it was added."""
        spans = self.events().where("kind = 'error'")
        return spans.select("path", "mtime", "code", F.explode(F.sequence(
            F.col("at"), F.timestamp_micros(F.unix_micros("at") + (F.col("times") - 1) * MINUTE), F.expr("INTERVAL 1 MINUTE"))).alias("at"))

    def moves(self) -> DataFrame:
        """What moves whenever a route changes: the export and its scan, ``src, kind, route, at``."""
        scans = self.reports().select("path", "mtime", "image_path")
        return self.events().where("kind = 'route'").join(scans, ["path", "mtime"]).select(
            F.explode(F.array(F.struct(F.col("path").alias("src"), F.lit("xml").alias("kind")),
                              F.struct(F.col("image_path").alias("src"), F.lit("image").alias("kind")))).alias("m"),
            "route", "at").select("m.*", "route", "at").where("src IS NOT NULL")

    def outcome(self) -> DataFrame:
        """One row per exam that has arrived: where it is now, since when, and what it took."""
        is_answer, last = F.col("kind") == "answer", F.max(F.when(F.col("kind") == "route", F.struct("at", "route", "registry_id")))
        return self.events().groupBy("path", "mtime").agg(
            last.alias("last"), F.count_if(is_answer).alias("n_sent"), F.coalesce(F.sum(F.when(~is_answer, F.col("times"))), F.lit(0)).alias("n_errors"),
            F.max_by("code", F.when(is_answer, F.col("at"))).alias("last_code")).select(
            "path", "mtime", F.col("last.route").alias("route"), F.when(F.col("last.route") != OUTGOING, F.col("last.at")).alias("settled_at"),
            "n_sent", "n_errors", "last_code", F.when(F.col("last.route") == ARCHIVE, F.col("last.registry_id")).alias("registry_id"))
