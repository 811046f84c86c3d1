"""Reading inbox folders as listing tables ``path, dir, file_name, mtime, content``.

``binaryFile`` reads the files of a folder in parallel but leaves out empty
files and names starting with ``_`` or ``.``.  An empty or oddly named export
must still get a report, so one task lists the folder for the files left out
and others read them, through ``pyarrow.fs``, which opens local, HDFS and object
store URIs.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

XML_GLOB = "*.[xX][mM][lL]"


def _listing(df: DataFrame) -> DataFrame:
    path = F.regexp_replace(F.col("path"), r"\Afile:", "")
    return df.select(path.alias("path"), F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1).alias("dir"),
                     F.regexp_extract(path, r"[^/]*\z", 0).alias("file_name"),
                     F.col("modificationTime").alias("mtime"), "content")


def _list_skipped(name_glob: str):
    """Lists, for each ``root`` folder, the files matching ``name_glob`` that ``binaryFile`` leaves out."""
    def find(batches):
        for batch in batches:
            for root in batch["root"]:
                filesystem, base = fs.FileSystem.from_uri(root)
                found = [f for f in filesystem.get_file_info(fs.FileSelector(base)) if f.is_file
                         and fnmatchcase(f.base_name, name_glob) and (f.size == 0 or f.base_name[0] in "_.")]
                yield pd.DataFrame({"root": root, "place": [f.path for f in found], "file_name": [f.base_name for f in found],
                                    "millis": [f.mtime_ns // 1_000_000 for f in found]})
    return find


def _read_files(batches):
    for batch in batches:
        contents = []
        for root, place in zip(batch["root"], batch["place"]):
            with fs.FileSystem.from_uri(root)[0].open_input_stream(place, compression=None) as stream:
                contents.append(stream.read())
        yield batch[["file_name", "millis"]].assign(content=contents)


def read_inbox(spark: SparkSession, folder: str, name_glob: str = XML_GLOB) -> DataFrame:
    """Every file of ``folder`` whose name matches ``name_glob``, without recursion, as a listing."""
    found = _listing(spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
                     .option("recursiveFileLookup", "false").load(folder))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    inbox = F.lit(root.toString().removeprefix("file:"))
    skipped = (spark.createDataFrame([(root.toUri().toString(),)], "root string")
               .mapInPandas(_list_skipped(name_glob), "root string, place string, file_name string, millis long")
               .repartition("place").mapInPandas(_read_files, "file_name string, millis long, content binary"))
    return found.unionByName(skipped.select(
        F.concat(inbox, F.lit("/"), "file_name").alias("path"), inbox.alias("dir"), "file_name",
        F.timestamp_millis("millis").alias("mtime"), "content"))


def read_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Every scan file of ``folder`` (any name), without recursion, as a listing."""
    return read_inbox(spark, folder, "*")
