"""Quality rules as a ledger: every rule is evaluated once per document and kept as one bit.

The ledger holds a document's measurements and the bits of the rules it fails.
A policy is a version number and the rules in force, so changing a policy, or
asking what each of its rules costs, reads the ledger and never the texts again.

Null texts count as empty; they fail the length rule.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.llm.rows import map_rows, texts_of

SYMBOLS = "#*$%&|<>"
# Word separators: the space and the control characters 9 to 13.
BLANKS = " \t\n\v\f\r"

# Each rule's SQL condition for failure over the ledger's measurements; a rule's bit is its place here.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words AND n_symbols > 5",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
    "shouting": "n_letters > 0 AND 10 * n_capitals > 5 * n_letters",
}
# Versioned policies: the rules in force.  Later versions are added, never changed.
POLICIES = {
    1: ("too_few_words", "repeated_passages"),
    2: ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")


def rule_mask(names) -> int:
    """The named rules' bits, together."""
    places = list(RULES)
    return sum(1 << places.index(name) for name in set(names))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    code = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pair = code[:-1] * len(number) + code[1:]
    if len(number) > 2_000_000:
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * len(number) + code[2:]
    order = np.argsort(window, kind="stable")
    same = np.flatnonzero(window[order[1:]] == window[order[:-1]])
    start = np.concatenate([order[same], order[same + 1]])
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[start + step] = True
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The text's measurements, in the order of ``MEASURES``; letters and capitals are those of ASCII."""
    raw = text.encode()
    words, codes = raw.split(), np.frombuffer(raw, np.uint8)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    letters = int(np.count_nonzero((codes | 32) - np.uint8(97) < 26))
    capitals = int(np.count_nonzero(codes - np.uint8(65) < 26))
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), letters, capitals)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measurements and ``failed``, the bits of the rules it fails."""
    def make():
        def handle(batch: pa.RecordBatch) -> dict:
            found = np.fromiter(chain.from_iterable(map(measure, texts_of(batch["text"]))), np.int64)
            columns = found.reshape(-1, len(MEASURES)).T
            return {"doc_id": batch["doc_id"]} | {k: pa.array(v) for k, v in zip(MEASURES, columns)}
        return handle
    rows = map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failed", sum(bits[1:], bits[0]))


def passes(version: int) -> Column:
    """True where a ledger row fails none of the rules in force in that policy version."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only this rule keeps out.

    One aggregation with partial sums over the failure bits; an empty ledger gives zeros.
    """
    in_force = F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[version])))
    counts = []
    for name in POLICIES[version]:
        bit = rule_mask([name])
        counts += [F.count_if(in_force.bitwiseAND(F.lit(bit)) != 0).alias(f"{name}_failed"),
                   F.count_if(in_force == bit).alias(f"{name}_alone")]
    rows = [F.struct(F.lit(n).alias("rule"), F.col(f"{n}_failed").alias("n_failed"), F.col(f"{n}_alone").alias("n_alone"))
            for n in POLICIES[version]]
    return ledger.agg(*counts).select(F.inline(F.array(*rows)))
