"""Reading inbox folders: case-insensitive .xml names, empty and hidden files, no recursion."""

from __future__ import annotations

import os

from perispark.operators.extract import extract_exams, probe_exports
from perispark.sources.inbox import read_inbox
from tests.docs import czm


def test_read_inbox_keeps_empty_and_hidden_files(spark, scratch):
    inbox = os.path.join(scratch, "in box")
    os.makedirs(os.path.join(inbox, "sub"))
    files = {"a.xml": czm().encode(), "B.XML": czm().encode(), "_c.xml": czm().encode(), ".d.Xml": czm().encode(),
             "empty.xml": b"", "x.xml.part": b"<partial", "notes.txt": b"text", "sub/e.xml": czm().encode()}
    for name, data in files.items():
        with open(os.path.join(inbox, name), "wb") as out:
            out.write(data)
    listing = read_inbox(spark, inbox)
    rows = {r["file_name"]: r for r in listing.collect()}
    assert set(rows) == {"a.xml", "B.XML", "_c.xml", ".d.Xml", "empty.xml"}
    assert rows["empty.xml"]["content"] == bytearray(b"") and rows["a.xml"]["dir"] == inbox
    exams = {r["file_name"]: r for r in extract_exams(probe_exports(listing)).collect()}
    assert exams["empty.xml"]["errors"] == [2] and exams["_c.xml"]["errors"] == []
