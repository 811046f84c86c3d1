"""Secret scan: fixed patterns, and strings that look random to character Markov models.

The patterns find assignments to secret-like names, access keys and long hex runs.
Two first-order character models, one of secret values and one of ordinary
identifiers, are trained on labelled strings: what the patterns find in all
documents, and the other words of a sample of them.  A string of ``MIN_RANDOM`` or more
key characters outside the patterns' spans is a secret of kind ``random`` when its
log-likelihood ratio per character exceeds that of every ordinary identifier seen.

Null texts count as empty and have no spans.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.llm.rows import bounded_sample, map_rows, texts_of

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Fewest characters of an assigned value and of an access key.
MIN_VALUE, MIN_ACCESS, MIN_RANDOM = 12, 18, 16
# Fewest different characters of a random string without digits; 16 random letters practically always have more.
MIN_DISTINCT = 8
KINDS = ("assign", "access", "hex", "random")

KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_-]{3,}")
# Documents that ordinary identifiers are taken from, at most, and how many of each.
TRAINING_ROWS = 3000
STRINGS_PER_TEXT = 200


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each pair of successive characters, and the ratio per character that a secret exceeds."""

    ratio: np.ndarray
    least: float

    def scores(self, values: list[str]) -> np.ndarray:
        """The mean ratio of each value, which must have two characters or more."""
        codes = np.frombuffer("\0".join([*values, ""]).encode("ascii"), np.uint8)
        each = np.where((codes[:-1] > 0) & (codes[1:] > 0), self.ratio[codes[:-1], codes[1:]], 0.0)
        sizes = np.array([len(v) for v in values])
        return np.add.reduceat(each, np.cumsum(sizes + 1) - sizes - 1) / (sizes - 1)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of every pattern match, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(value: str, model: RandomnessModel) -> bool:
    """Whether the model takes a string of key characters for a secret."""
    if not any(map(str.isdigit, value)):
        # Rules of dashes repeat few characters, paths and names join words, and constants are words in capitals.
        if len(set(value)) < MIN_DISTINCT:
            return False
        value = "".join(filter(str.isalpha, value))
        value = value.lower() if value.isupper() else value
    return model.scores([value])[0] > model.least


def find_secrets(text: str, model: RandomnessModel | None) -> tuple[list, list]:
    """The pattern spans, and those with the model's added, each as (start, kind number, end)."""
    base = pattern_spans(text)
    added = []
    for m in KEY_RUN.finditer(text) if model else ():
        if (looks_random(m.group(), model)
                and not any(start < m.end() and m.start() < end for start, _, end in base)):
            added.append((m.start(), 3, m.end()))
    return base, sorted(base + added)


def ordinary(word: str) -> bool:
    """Whether an identifier reads like words: digits only at its end, capitals few or throughout."""
    stem = word.rstrip("0123456789")
    return not any(map(str.isdigit, stem)) and (stem.isupper() or 4 * sum(map(str.isupper, stem)) <= len(stem))


def labelled_secrets(text: str) -> list[str]:
    """Secret values that the patterns find in a text."""
    return [text[start:end] if kind else ASSIGNED.match(text, start).group(1) for start, kind, end in pattern_spans(text)]


def ordinary_identifiers(text: str) -> list[str]:
    """Identifiers that read like words and are not part of a labelled secret, drawn from all over the text."""
    plain = [w for w in IDENTIFIER.findall(text) if ordinary(w)]
    drawn = sorted(nsmallest(STRINGS_PER_TEXT, range(len(plain)), key=lambda k: crc32(b"%d" % k)))
    taken = " ".join(labelled_secrets(text))
    return [plain[k] for k in drawn if plain[k] not in taken]


def pair_counts(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one within the strings, shape (128, 128)."""
    codes = np.frombuffer("\0".join(["", *strings]).encode("ascii"), np.uint8).astype(int)
    counts = np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)
    counts[0] = counts[:, 0] = 0
    return counts


def fit_randomness(secrets: np.ndarray, plain: list[str], margin: float = 0.5) -> RandomnessModel | None:
    """Fit both character models; None without any ordinary identifier to compare with.

    ``secrets`` holds the pair counts of labelled secrets, which may all be zero.
    The threshold lies ``margin`` above the highest ratio of an ordinary string of
    ``MIN_RANDOM`` characters, made by joining successive identifiers.
    """
    if not plain:
        return None
    counts = np.zeros((2, 128, 128))
    # Random strings draw on the whole key alphabet, whatever the labelled ones hold: what follows
    # a character in those weighs no more than the even prior, however many they are.
    keys = [c for c in range(128) if KEY_RUN.fullmatch(chr(c) * MIN_RANDOM)]
    counts[0][np.ix_(keys, keys)] = 5.0
    counts[0] += secrets * np.minimum(1.0, 5.0 * len(keys) / np.maximum(secrets.sum(axis=1, keepdims=True), 1))
    counts[1] = pair_counts(plain)
    # After a character seldom seen, each model expects the characters it has met anywhere.
    anywhere = counts.sum(axis=1, keepdims=True) + 0.5
    counts += 2 * anywhere / anywhere.sum(axis=2, keepdims=True)
    counts /= counts.sum(axis=2, keepdims=True)
    model = RandomnessModel(np.log(counts[0] / counts[1]), 0.0)
    joined = [v for i in range(0, len(plain), 4) if len(v := "_".join(plain[i:i + 4])) >= MIN_RANDOM]
    model.least = max(0.0, float(model.scores(joined).max()) if joined else 0.0) + margin
    return model


def train_randomness(documents: DataFrame, limit: int = TRAINING_ROWS) -> RandomnessModel | None:
    """Train on the labelled secrets of all documents, and on the identifiers of at most about ``limit`` that hold some."""
    def count():
        def handle(batch: pa.RecordBatch) -> dict:
            found = pair_counts([s for t in texts_of(batch["text"]) for s in labelled_secrets(t)]).ravel()
            pairs = np.flatnonzero(found)
            return {"pair": pa.array(pairs, pa.int64()), "n": pa.array(found[pairs], pa.int64())}
        return handle

    def name():
        def handle(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"],
                    "plain": pa.array([ordinary_identifiers(t) for t in texts_of(batch["text"])], pa.list_(pa.string()))}
        return handle
    secrets = np.zeros(128 * 128)
    for row in map_rows(documents.select("text"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        secrets[row.pair] = row.n
    wordy = documents.select("doc_id", "text").where(F.col("text").rlike(IDENTIFIER.pattern))
    rows = sorted(map_rows(bounded_sample(wordy, "doc_id", limit), name, "doc_id long, plain array<string>").collect())
    return fit_randomness(secrets.reshape(128, 128), [s for r in rows for s in r.plain])


def joined_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame, model: RandomnessModel | None) -> DataFrame:
    """One row per document: counts by kind, a digest of the pattern spans and all spans as ``kind:start:end``."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        ratios = sent.value

        def handle(batch: pa.RecordBatch) -> dict:
            found = [find_secrets(t, ratios) for t in texts_of(batch["text"])]
            count = lambda kind: pa.array([sum(s[1] == kind for s in spans) for _, spans in found], pa.int64())
            digest = [hashlib.sha256(joined_spans(base).encode()).hexdigest() for base, _ in found]
            return {"doc_id": batch["doc_id"], "n_assign": count(0), "n_access": count(1), "n_hex": count(2),
                    "base_sha256": pa.array(digest), "spans": pa.array([joined_spans(s) for _, s in found]),
                    "n_random": count(3)}
        return handle
    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, n_assign long, n_access long, n_hex long, "
                    "base_sha256 string, spans string, n_random long")


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, model: RandomnessModel | None) -> DataFrame:
    """The documents with every secret replaced in ``text``; all other columns stay, and null texts stay null."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: redact(t, find_secrets(t, sent.value)[1]), na_action="ignore")
    return documents.withColumn("text", clean("text"))
