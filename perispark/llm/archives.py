"""WARC archives: whole-stream gzip files rewritten with one gzip member per record and an offset index.

``write_archives`` packs pages into archives compressed as one stream each, with
equal payloads stored once.  ``rewrite_archives`` is the normaliser: it inflates
each archive once from start to end, writes every record as a member of its own
and notes where each begins.  ``read_archives`` then fetches records by offset.

Tasks reach files through Arrow's file systems, so the folder may be any that the
executors share.  A file appears under its name only when it is complete.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.session import cut_lineage

# Equal payloads of at least this many bytes are stored once.
SHARED_PAYLOAD = 100
GZIP = 16 + zlib.MAX_WBITS
LEVEL, CHUNK = 4, 1 << 18


def write_whole(path: str, parts: Iterator[bytes]) -> None:
    """Write a file under another name and move it into place, so that repeated tasks leave one whole file."""
    system, target = fs.FileSystem.from_uri(path)
    draft = f"{target}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as out:
        for part in parts:
            out.write(part)
    system.move(draft, target)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the HTTP header, with the full length, and no payload."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header if refers_to is not None else header + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%') if url else f'urn:page:{page_id}'}",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.lower(): value.strip() for name, value in pairs}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an uncompressed archive, one by one, holding no more than one record and one chunk."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            whole = end + 8 + int(header_fields(bytes(held[:end]))["content-length"])
            if len(held) < whole:
                break
            yield bytes(held[:whole])
            del held[:whole]
    if held.strip():
        raise ValueError("the archive ends within a record")


def inflate(path: str) -> Iterator[bytes]:
    """The content of a gzip file as chunks, whatever its number of members."""
    system, source = fs.FileSystem.from_uri(path)
    with system.open_input_stream(source, compression=None) as file:
        machine = zlib.decompressobj(GZIP)
        while raw := file.read(CHUNK):
            while raw:
                yield machine.decompress(raw)
                raw = machine.unused_data
                if machine.eof:
                    machine = zlib.decompressobj(GZIP)


def squeeze(data: bytes) -> bytes:
    machine = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return machine.compress(data) + machine.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as WARC records below ``folder``, one gzip stream per task; returns the archives' ``path``.

    A page's payload is its html in UTF-8; null html is an empty payload and a null
    url is named after the page.  Of equal payloads of ``SHARED_PAYLOAD`` bytes or
    more, the page with the smallest id is the response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = pages.select("page_id", F.octet_length(payload).alias("size"), F.unhex(F.sha2(payload, 256)).alias("digest"))
    shared = (sums.where(F.col("size") >= SHARED_PAYLOAD).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = (sums.select("page_id", "digest").join(shared, "digest").where("page_id <> first")
                .select("page_id", F.col("first").alias("refers_to")))
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{TaskContext.get().partitionId():06d}-whole.warc.gz"
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return

        def stream() -> Iterator[bytes]:
            machine = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            for batch in (b for part in ([first], batches) for b in part):
                for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                    yield machine.compress(record(*row, date))
            yield machine.flush()
        write_whole(path, stream())
        yield pa.RecordBatch.from_pydict({"path": [path]})
    return cut_lineage(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string"))


def per_file(files: DataFrame, handle, schema: str) -> DataFrame:
    """Apply ``handle(path)``, which yields Arrow batches, to every file, spread over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from handle(path)
    slots = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(slots).mapInArrow(run, schema)


def rewrite_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of one gzip stream with a member per record; returns the new ``path``, ``index`` and ``records``.

    The index beside each new archive has one JSON line per record: its id, offset and length.
    """
    def handle(path: str) -> Iterator[pa.RecordBatch]:
        target, lines, at = path.replace("-whole.warc.gz", ".warc.gz"), [], 0

        def members() -> Iterator[bytes]:
            nonlocal at
            for one in split_records(inflate(path)):
                member = squeeze(one)
                name = header_fields(one[:one.index(b"\r\n\r\n")])["warc-record-id"]
                lines.append(json.dumps({"id": name, "offset": at, "length": len(member)}) + "\n")
                at += len(member)
                yield member
        write_whole(target, members())
        write_whole(f"{target}.index", (line.encode() for line in lines))
        yield pa.RecordBatch.from_pydict({"path": [target], "index": [f"{target}.index"], "records": [len(lines)]})
    return cut_lineage(per_file(archives, handle, "path string, index string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the rewritten archives, fetched by its offset in the index.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``.  A response's length and digest are taken from its payload, and a
    mismatch with its header is an error; a revisit's are those of its header.
    """
    number = lambda name: int(name.strip("<>").rpartition(":")[2])

    def handle(path: str) -> Iterator[pa.RecordBatch]:
        system, source = fs.FileSystem.from_uri(path)
        with system.open_input_stream(f"{source}.index", compression=None) as file:
            places = [json.loads(line) for line in file.read().splitlines()]
        rows = []
        with system.open_input_file(source) as file:
            for place in places:
                head, block = zlib.decompress(file.read_at(place["length"], place["offset"]), GZIP).split(b"\r\n\r\n", 1)
                fields, (http, payload) = header_fields(head), block.split(b"\r\n\r\n", 1)
                size, digest = int(header_fields(http)["content-length"]), fields["warc-payload-digest"].partition(":")[2]
                if fields["warc-type"] == "response":
                    payload = payload[:-4]
                    if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{path}: damaged record {fields['warc-record-id']}")
                refers_to = fields.get("warc-refers-to")
                rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"],
                             number(refers_to) if refers_to else None))
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_pydict({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), kinds)})
    return per_file(archives, handle, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
