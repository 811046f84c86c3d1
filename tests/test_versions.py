"""Copies of a listing are dropped, and wanted versions found, without moving file bytes."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from perispark.jobs import intake, messages
from perispark.operators import joins
from perispark.sources.tables import Tables
from perispark.sources.versions import KEY, one_per_version
from tests.compare import rows_of_spark


def shuffles_bytes(df) -> bool:
    """Whether file bytes, raw or encoded, go through an exchange, as they are or as the first value of a group."""
    df.collect()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    exchanges = [p for p in text.getvalue().split("\n\n") if ") Exchange" in p.split("\n")[0]]
    return "partial_first(content" in text.getvalue() or any("content#" in e or "encoded#" in e for e in exchanges)


@pytest.mark.parametrize("table", ["images", "exports"])
def test_one_row_of_each_version(spark, data_root, table):
    listing = getattr(Tables(spark, f"{data_root}/odd"), table)
    assert listing.count() > listing.select(*KEY).distinct().count()
    expected = rows_of_spark(listing.dropDuplicates(KEY))
    assert rows_of_spark(one_per_version(listing)) == expected
    assert rows_of_spark(one_per_version(listing.select("*"), spread=True)) == expected
    wanted = listing.where(F.col("path").contains("7"))
    assert rows_of_spark(one_per_version(listing, wanted)) == rows_of_spark(wanted.dropDuplicates(KEY))


def test_long_lists_of_rows_give_the_same(spark, data_root, monkeypatch):
    listing = Tables(spark, f"{data_root}/odd").images
    expected = rows_of_spark(listing.dropDuplicates(KEY))
    monkeypatch.setattr(joins.bounded_broadcast, "__defaults__", (1,))
    assert rows_of_spark(one_per_version(listing)) == expected
    assert rows_of_spark(one_per_version(listing, listing)) == expected


def test_no_shuffle_carries_file_bytes(spark, small):
    assert shuffles_bytes(Tables(spark, small).images.dropDuplicates(KEY))
    for job in (intake.encode_attachments, intake.compact_exports, messages.render_media):
        assert not shuffles_bytes(job(spark, small)), job.__name__
