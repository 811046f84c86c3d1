"""Language identification by a bidirectional gated recurrent network over UTF-8 bytes.

A text is cut into windows of ``WINDOW`` bytes.  Two small gated recurrent layers
read each window from either end, every byte position gets a probability per
language, and the document's probabilities are the mean over all its positions.
Gates and candidates use clipped linear activations, which cost a fraction of
``exp`` and ``tanh``.  The network is trained by backpropagation through time on
windows of a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perispark.llm.rows import free_name, held_out, map_rows, sample_per_value

WINDOW = 64
HIDDEN = 6
# Labelled documents that training windows are cut from, at most.
TRAINING_ROWS = 2000
UNDETERMINED = "und"
# Windows that go through the network together.
LANES = 8192


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script; fractions, superscripts and Roman numerals are none."""
    return any(map(str.isalpha, text or ""))


@dataclass
class Layer:
    """One reading direction: ``table`` holds each byte's input to both gates and the candidate."""

    table: np.ndarray      # (3 * hidden, 256)
    gates: np.ndarray      # (2 * hidden, hidden): update gate, then reset gate
    candidate: np.ndarray  # (hidden, hidden)

    def parts(self) -> list[np.ndarray]:
        return [self.table, self.gates, self.candidate]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray     # (languages, 2 * hidden + 1), the last column being the bias


def new_layer(hidden: int, rng: np.random.Generator) -> Layer:
    table = rng.normal(0, 0.3, (3 * hidden, 256))
    table[:2 * hidden] += 0.5
    return Layer(table.astype("f4"), rng.normal(0, 0.2, (2 * hidden, hidden)).astype("f4"),
                 rng.normal(0, 0.3, (hidden, hidden)).astype("f4"))


def read_window(layer: Layer, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step, shape (steps, hidden, lanes); ``trace`` collects what the backward pass needs."""
    hidden, lanes = layer.candidate.shape[0], codes.shape[1]
    state, states = np.zeros((hidden, lanes), "f4"), np.empty((len(codes), hidden, lanes), "f4")
    for step, code in enumerate(codes):
        given = layer.table.take(code, axis=1)
        gate = layer.gates @ state
        gate += given[:2 * hidden]
        np.clip(gate, 0, 1, out=gate)
        update, reset = gate[:hidden], gate[hidden:]
        new = layer.candidate @ (reset * state)
        new += given[2 * hidden:]
        np.clip(new, -1, 1, out=new)
        if trace is not None:
            trace.append((state.copy(), update.copy(), reset.copy(), new.copy()))
        new -= state
        new *= update
        state += new
        states[step] = state
    return states


def unroll(layer: Layer, codes: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the layer's parts, given those of its states, by going back through all steps."""
    hidden = layer.candidate.shape[0]
    into_gates, into_candidate = np.zeros_like(layer.gates), np.zeros_like(layer.candidate)
    given = np.empty((len(codes), 3 * hidden, codes.shape[1]), "f4")
    flow = np.zeros_like(wanted[0])
    for step in range(len(codes) - 1, -1, -1):
        state, update, reset, new = trace[step]
        flow = flow + wanted[step]
        d_new = flow * update * (np.abs(new) < 1)
        d_update = flow * (new - state) * ((update > 0) & (update < 1))
        mixed = layer.candidate.T @ d_new
        d_reset = mixed * state * ((reset > 0) & (reset < 1))
        d_gate = np.concatenate([d_update, d_reset])
        into_gates += d_gate @ state.T
        into_candidate += d_new @ (reset * state).T
        given[step] = np.concatenate([d_gate, d_new])
        flow = flow * (1 - update) + mixed * reset + layer.gates.T @ d_gate
    flat = codes.ravel()
    table = np.stack([np.bincount(flat, given[:, k].ravel(), 256) for k in range(3 * hidden)])
    return [table.astype("f4"), into_gates, into_candidate]


def position_odds(model: LanguageModel, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probability of each language at each position, shape (steps, languages, lanes)."""
    hidden = ahead.shape[1]
    odds = model.output[:, :hidden] @ ahead
    odds += model.output[:, hidden:2 * hidden] @ back
    odds += model.output[:, -1][:, None]
    np.clip(odds, -30, 30, out=odds)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def train_network(windows: np.ndarray, targets: np.ndarray, languages: list[str], steps: int = 350,
                  lanes: int = 256, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit the network on (windows, WINDOW) bytes and one language number each, with Adam steps."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, new_layer(HIDDEN, rng), new_layer(HIDDEN, rng),
                          rng.normal(0, 0.1, (len(languages), 2 * HIDDEN + 1)).astype("f4"))
    parts = [*model.forward.parts(), *model.backward.parts(), model.output]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    by_language = [np.flatnonzero(targets == k) for k in range(len(languages))]
    for turn in range(1, steps + 1):
        kind = rng.integers(0, len(languages), lanes)
        picked = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in kind])
        codes = np.ascontiguousarray(windows[picked].T)
        traces: tuple[list, list] = ([], [])
        ahead = read_window(model.forward, codes, traces[0])
        back = read_window(model.backward, codes[::-1], traces[1])[::-1]
        wrong = position_odds(model, ahead, back)
        wrong[:, kind, np.arange(lanes)] -= 1
        wrong /= lanes * len(codes)
        into_output = np.concatenate([np.einsum("tlb,thb->lh", wrong, ahead, optimize=True),
                                      np.einsum("tlb,thb->lh", wrong, back, optimize=True),
                                      wrong.sum(axis=(0, 2))[:, None]], axis=1)
        slopes = [*unroll(model.forward, codes, traces[0], model.output[:, :HIDDEN].T @ wrong),
                  *unroll(model.backward, codes[::-1], traces[1],
                          (model.output[:, HIDDEN:-1].T @ wrong)[::-1]), into_output]
        norm = float(np.sqrt(sum(float(np.square(s).sum()) for s in slopes)))
        pace = rate * (1 - 0.9 * turn / steps)
        for part, slope, m, v in zip(parts, slopes, first, second):
            slope = slope / max(norm, 1.0)
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            part -= (pace * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)).astype("f4")
    return model


def cut_windows(raw: bytes) -> np.ndarray:
    """All of a text's bytes as rows of ``WINDOW``, the last one filled up with line breaks."""
    short = -len(raw) % WINDOW
    return np.frombuffer(raw + b"\n" * short, np.uint8).reshape(-1, WINDOW)


def document_odds(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean probability per language over each text's positions, shape (texts, languages); texts must not be empty."""
    raws = [t.encode() for t in texts]
    owner = np.repeat(np.arange(len(raws)), [-(-len(r) // WINDOW) for r in raws])
    start = np.concatenate([np.arange(-(-len(r) // WINDOW)) for r in raws]) * WINDOW
    left = np.minimum(np.array([len(r) for r in raws])[owner] - start, WINDOW)
    windows = np.concatenate([cut_windows(r) for r in raws])
    sums = np.zeros((len(raws), len(model.languages)))
    for at in range(0, len(windows), LANES):
        codes = np.ascontiguousarray(windows[at:at + LANES].T)
        ahead = read_window(model.forward, codes)
        back = read_window(model.backward, codes[::-1])[::-1]
        odds = position_odds(model, ahead, back)
        ends = left[at:at + LANES]
        for lane in np.flatnonzero(ends < WINDOW):
            odds[ends[lane]:, :, lane] = 0
        pooled = odds.sum(axis=0)
        for k in range(len(model.languages)):
            sums[:, k] += np.bincount(owner[at:at + LANES], pooled[k], len(raws))
    return sums / sums.sum(axis=1, keepdims=True)


def predict_languages(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language and its probability; ``und`` and 0 for texts without a letter or without a model."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if model is not None and has_letter(t)]
    if known:
        odds = document_odds(model, [texts[i] for i in known])
        for i, row in zip(known, odds):
            names[i], scores[i] = model.languages[int(row.argmax())], float(min(row.max(), 1.0))
    return names, scores


def fit_languages(texts: list[str], langs: list[str], per_text: int = 12, seed: int = 3) -> LanguageModel | None:
    """Train on up to ``per_text`` windows of each labelled text; None without any labelled text holding a letter."""
    rng, windows, targets = np.random.default_rng(seed), [], []
    pairs = [(t, lang) for t, lang in zip(texts, langs) if has_letter(t)]
    languages = sorted({lang for _, lang in pairs})
    if not languages:
        return None
    for text, lang in pairs:
        own = cut_windows(text.encode())
        own = own[rng.permutation(len(own))[:per_text]]
        windows.append(own)
        targets += [languages.index(lang)] * len(own)
    return train_network(np.concatenate(windows), np.array(targets), languages)


def train_languages(documents: DataFrame, limit: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about ``limit`` documents outside the held-out fifth, with some of every language that they name."""
    known = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    rows = sample_per_value(known, "doc_id", "lang", limit).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or "", r.lang))
    return fit_languages([r.text for r in rows], [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``; only the text is read."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        network = sent.value

        def handle(batch: pa.RecordBatch) -> dict:
            names, scores = predict_languages(network, batch["text"].to_pylist())
            return {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(scores, pa.float64())}
        return handle
    found = map_rows(documents.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents whose language can be told, with all their columns; a null ``lang`` is filled in.

    Without a model, every text that holds a letter is kept, its ``lang`` as it is.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def found(texts):
        if sent.value is None:
            return texts.__class__([None if has_letter(t) else UNDETERMINED for t in texts], dtype=object)
        return texts.__class__(predict_languages(sent.value, texts.tolist())[0], dtype=object)
    name = free_name(documents, "found_language")
    marked = documents.withColumn(name, found.asNondeterministic()("text"))
    return marked.where(~F.col(name).eqNullSafe(UNDETERMINED)).withColumn("lang", F.coalesce("lang", name)).drop(name)
