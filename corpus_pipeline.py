"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept; ``run`` stores every stage's result, so that a failure repeats one
stage and not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.llm import jobs, language, mixing, near, pieces, secrets
from perispark.session import work_dir
from perispark.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, and name the language of the rest where it is missing."""
    return language.keep_identified(docs, language.train_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its five-word shingles."""
    kept = near.near_duplicates(docs, shingle=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts by a mark."""
    clean = secrets.redact_secrets(docs, secrets.train_randomness(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw as many tokens as there are, so that sources, languages and topics meet their target shares; some texts repeat."""
    return mixing.draw_documents(docs, mixing.mix_documents(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into token ids."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last stage's table."""
    docs, stored = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
