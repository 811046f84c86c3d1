"""Quality classifier: support vectors over n-gram indicators scaled by class log-count ratios.

Every document is reduced to the set of byte trigrams it holds, plus the word pairs
that repeat one word, taken together by how often they occur.  Each indicator is
scaled by the log ratio of how often good and poor documents hold it, the scaled
vectors are brought to unit length, and a linear hinge-loss model is fitted by dual
coordinate descent.  A logistic curve over the margin turns it into a probability.

Null and empty texts have one trigram of line breaks and get the score that this
earns; with no labelled documents at all every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.llm.rows import bounded_sample, held_out, map_rows, texts_of

FEATURE_BITS = 18
# Labelled documents that the hinge-loss model is fitted on, at most.
TRAINING_ROWS = 4000
# Shares of all words at which pairs of one repeated word count as a further indicator.
PAIR_STEPS = (0.0, 0.02, 0.1, 0.3)
# A document scoring below this is predicted to be of poor quality.
KEEP_SCORE = 0.3


@dataclass
class QualityModel:
    """Weights per trigram slot with the log-count ratios multiplied in, and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        length = float(np.sqrt(np.square(self.ratios[features]).sum()))
        margin = float(self.weights[features].sum()) / length if length else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def indicator_slots(text: str, seen: np.ndarray) -> np.ndarray:
    """The distinct slots of a text's n-grams; ``seen`` is scratch space of one entry per slot.

    Slots below ``len(PAIR_STEPS)`` stand for word pairs that repeat one word.
    """
    raw = np.frombuffer(f"\n{text}\n".encode(), np.uint8).astype(np.uint32)
    code = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    slot = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    np.maximum(slot, len(PAIR_STEPS), out=slot)
    words = text.split()
    pairs = sum(map(eq, words, islice(words, 1, None)))
    passed = [k for k, share in enumerate(PAIR_STEPS) if pairs > share * len(words) and pairs]
    slot = np.concatenate([slot, np.array(passed, np.uint32)])
    place = np.arange(len(slot), dtype=np.int32)
    seen[slot] = place
    return slot[seen[slot] == place]


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of good and poor documents that hold each slot."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                 cost: float = 1.0, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Hinge-loss weights: each step solves one document's dual variable exactly.

    The cost of each class is weighed by the other's share, so the rare class counts as much.
    """
    sign = np.where(good, 1.0, -1.0)
    share = np.clip(good.mean(), 0.01, 0.99)
    bound = np.where(good, cost * 0.5 / share, cost * 0.5 / (1 - share))
    weights, dual, rng = np.zeros(1 << FEATURE_BITS), np.zeros(len(rows)), np.random.default_rng(seed)
    norms = np.array([max(float(v @ v), 1e-9) for v in values])
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), bound[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and shift of a logistic curve over margins, fitted by damped Newton steps."""
    slope, shift = 1.0, 0.0
    x = np.stack([margins, np.ones_like(margins)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        gradient = x @ (p - good) + 1e-2 * np.array([slope, 0.0])
        curve = (x * (p * (1 - p))) @ x.T + np.diag([1e-2, 1e-6])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        slope, shift = slope - step[0], shift - step[1]
    return float(slope), float(shift)


def fit_quality(texts: list[str], good: np.ndarray) -> QualityModel:
    """Fit the classifier on labelled texts; without both classes every text scores the known class or 0.5."""
    seen = np.zeros(1 << FEATURE_BITS, np.int32)
    good = np.asarray(good, bool)
    if not len(good) or good.all() or not good.any():
        known = 0.0 if not len(good) else 4.0 if good.all() else -4.0
        return QualityModel(seen.astype(float), seen.astype(float), 0.0, known)
    rows = [indicator_slots(t, seen) for t in texts]
    ratios = log_count_ratios(rows, good)
    values = [ratios[r] / max(float(np.linalg.norm(ratios[r])), 1e-9) for r in rows]
    # The curve is fitted on margins that the weights have not seen: each half scores the other.
    margins, half = np.zeros(len(rows)), np.arange(len(rows)) % 2
    for part in (0, 1):
        own = np.flatnonzero(half == part)
        weights = dual_descent([rows[i] for i in own], [values[i] for i in own], good[own])
        for i in np.flatnonzero(half != part):
            margins[i] = weights[rows[i]] @ values[i]
    slope, shift = logistic_curve(margins, good)
    return QualityModel(dual_descent(rows, values, good) * ratios, ratios, max(slope, 0.0), shift)


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most about ``limit`` labelled documents outside the held-out fifth."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    known = bounded_sample(known.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id", limit)
    rows = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit_quality([r.text for r in rows], np.array([r.quality == 1 for r in rows], bool))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``; only the text is scored."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        fitted, seen = sent.value, np.zeros(1 << FEATURE_BITS, np.int32)
        return lambda batch: {
            "doc_id": batch["doc_id"],
            "score": pa.array([fitted.score(indicator_slots(t, seen)) for t in texts_of(batch["text"])], pa.float64())}
    scored = map_rows(documents.select("doc_id", "text"), make, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
