"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perispark.llm import (archives, divergence, language, licenses, mixing, near, pieces, quality, ranking, rules, search,
                           secrets, shards)
from perispark.session import work_dir
from perispark.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_documents(read_table(spark, folder, "documents"), path)


def similar_vectors(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query vector, queries being those whose id ``every`` divides."""
    vectors = search.whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return search.top_products(vectors.where(F.col("id") % every == 0), vectors, k)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document, by fixed pattern and by how random a string looks."""
    documents = read_table(spark, folder, "documents")
    return secrets.scan_secrets(documents, secrets.train_randomness(documents))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return quality.score_quality(documents, quality.train_quality(documents, read_table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that name theirs."""
    documents = read_table(spark, folder, "documents")
    return language.identify_languages(documents, language.train_languages(documents))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of eight and a place in it for every document, the shards being nearly equal in bytes."""
    return shards.shard_by_bytes(read_table(spark, folder, "documents"), 8)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all pages into WARC archives with an offset index, and list the records read back from them."""
    whole = archives.write_archives(read_table(spark, folder, "pages"), work_dir(spark, "archives"))
    return archives.read_archives(archives.rewrite_archives(whole))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their word pairs, and the one to keep of each."""
    return near.near_duplicates(read_table(spark, folder, "documents"), shingle=2, percent=80)


def rule_verdicts(spark: SparkSession, folder: str, version: int = max(rules.POLICIES)) -> DataFrame:
    """Measurements, failed rules and the verdict of one policy version for every document."""
    ledger = rules.rule_ledger(read_table(spark, folder, "documents"))
    base = F.col("failed").bitwiseAND(F.lit(rules.rule_mask(rules.POLICIES[1]))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & rules.passes(version)).alias("kept"), "failed")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for balanced sources, languages and topics, and whether it is drawn."""
    return mixing.mix_documents(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use departs from that of the other sources of its language, and by which terms."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` documents that fit each benchmark item best."""
    return ranking.rank_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"), k)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, by notice phrase and identifier tag, and how much they ask for."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))
