"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file is compiled into three machines: the normaliser (a blank becomes the
word mark), the pieces (each an arc from its text to its id) and the byte fallback
(an arc from any character without a piece to the ids of its bytes).  Composed with
one stretch of text they form a lattice, and the path of least total weight gives
the ids.  Unigram models weigh an arc by its piece's negative score.  Merge (BPE)
models have a fourth machine, which lets two pieces follow each other only if
merging their joint text gives back these two; that leaves one path.

No piece holds a word mark after another character, so texts are cut there and each
distinct stretch is solved once.  Decoding runs the machines backwards.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from perispark.llm.rows import map_rows, texts_of

MARK = "▁"
UNIGRAM, MERGES = 1, 2
# Distinct stretches and piece pairs whose solution a task keeps.
KEPT_STRETCHES, KEPT_PAIRS = 600_000, 600_000


def message_fields(raw: bytes) -> dict[int, list]:
    """Field values of a protocol-buffer message by number: whole numbers, or bytes."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = raw[at], at + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value
    while at < len(raw):
        key = number()
        if key & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            value, at = raw[at:at + size], at + size
        found.setdefault(key >> 3, []).append(value)
    return found


class PieceTransducer:
    """The compiled machines of one model, with the solutions found so far."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        fields = message_fields(model)
        trainer, normaliser = message_fields(fields[2][0]), message_fields(fields.get(3, [b""])[0])
        self.kind = trainer.get(3, [UNIGRAM])[0]
        if self.kind not in (UNIGRAM, MERGES):
            raise ValueError("only unigram and merge models are supported")
        if normaliser.get(2, [b""])[0] or normaliser.get(4, [1])[0] or not normaliser.get(5, [1])[0]:
            raise ValueError("the model must keep characters and blanks as they are")
        self.prefix = bool(normaliser.get(3, [1])[0])
        self.texts: list[bytes] = []
        self.arcs: dict[str, tuple[int, float]] = {}
        self.bytes = [0] * 256
        for i in range(processor.vocab_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.texts.append(b"")
            else:
                self.arcs[piece] = i, processor.get_score(i)
                self.texts.append(piece.replace(MARK, " ").encode())
        if not any(self.bytes):
            raise ValueError("the model needs byte fallback")
        self.longest = max(map(len, self.arcs))
        self.fallback = 10 - min(score for _, score in self.arcs.values())
        self.pairs: dict[tuple[str, str], bool] = {}
        self.solved: dict[str, bytes] = {}

    @cached_property
    def stretches(self) -> re.Pattern:
        """Cuts a normalised text where no piece can reach across: before word marks and around lone characters."""
        joined = {c for piece in self.arcs if len(piece) > 1 for c in piece}
        lone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        return re.compile(f"{MARK}*[^{MARK}{lone}]+|{MARK}+|[{lone}]" if lone else f"{MARK}*[^{MARK}]+|{MARK}+")

    def merged(self, text: str) -> list[str]:
        """The text's symbols after merging the best-scored neighbours until none form a piece."""
        symbols = list(text)
        while True:
            best, place = -np.inf, -1
            for k, (one, two) in enumerate(pairwise(symbols)):
                arc = self.arcs.get(one + two)
                if arc is not None and arc[1] > best:
                    best, place = arc[1], k
            if place < 0:
                return symbols
            symbols[place:place + 2] = [symbols[place] + symbols[place + 1]]

    def may_follow(self, one: str, two: str) -> bool:
        """Whether a merge model can put ``two`` after ``one``; the empty text stands for the start."""
        known = self.pairs.get((one, two))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[one, two] = self.merged(one + two) == ([one, two] if one else [two])
        return known

    def merge_path(self, text: str) -> list[str]:
        """The one path that the merge machine leaves, longest arcs tried first."""
        arcs, pairs, dead = self.arcs, self.pairs, set()
        path, at, last = [], 0, ""
        while at < len(text):
            for end in range(min(at + self.longest, len(text)), at, -1):
                piece = text[at:end]
                if piece not in arcs and end > at + 1:
                    continue
                fits = pairs.get((last, piece))
                if (self.may_follow(last, piece) if fits is None else fits) and (end, piece) not in dead:
                    path.append(piece)
                    at, last = end, piece
                    break
            else:
                dead.add((at, last))
                path.pop()
                at -= len(last)
                last = path[-1] if path else ""
        return path

    def lightest_path(self, text: str) -> list[str]:
        """The path of least total weight: sums along a path, the minimum over paths."""
        weight, back = [0.0] + [np.inf] * len(text), [0] * (len(text) + 1)
        for at in range(len(text)):
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                arc = self.arcs.get(text[at:end])
                if arc is None and end > at + 1:
                    continue
                total = weight[at] + (self.fallback if arc is None else -arc[1])
                if total < weight[end]:
                    weight[end], back[end] = total, at
        path, end = [], len(text)
        while end:
            path.append(text[back[end]:end])
            end = back[end]
        return path[::-1]

    def solve(self, stretch: str) -> bytes:
        """Ids of one stretch as packed 32-bit numbers."""
        ids: list[int] = []
        for piece in self.merge_path(stretch) if self.kind == MERGES else self.lightest_path(stretch):
            arc = self.arcs.get(piece)
            ids += [arc[0]] if arc else [self.bytes[b] for b in piece.encode()]
        if len(self.solved) >= KEPT_STRETCHES:
            self.solved.clear()
        found = self.solved[stretch] = array("i", ids).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        text = (MARK if self.prefix else "") + text.replace(" ", MARK)
        solved = self.solved
        return np.frombuffer(b"".join([solved.get(s) or self.solve(s) for s in self.stretches.findall(text)]), np.int32)

    def decode(self, ids) -> str:
        """The text of a sequence of ids; control pieces have none, and bytes that form no character become U+FFFD."""
        texts = self.texts
        raw = b"".join([texts[i] for i in ids])
        return raw.decode(errors="replace")[self.prefix and raw[:1] == b" ":]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``tokens`` and ``lossless``.

    The model file is read where the job is started and sent to the tasks.
    ``lossless`` tells whether decoding the ids gives the text back; only texts that
    hold the word mark itself fail this.  Null and empty texts have no tokens.
    """
    with open(model_path, "rb") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())

    def make():
        machine = PieceTransducer(sent.value)

        def handle(batch: pa.RecordBatch) -> dict:
            found, same = [], []
            for text in texts_of(batch["text"]):
                ids = machine.encode(text)
                found.append(ids)
                same.append(machine.decode(ids.tolist()) == text)
            sizes = np.array([len(f) for f in found], np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *found])
            return {"doc_id": batch["doc_id"], "n_tokens": pa.array(sizes),
                    "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), "lossless": pa.array(same, pa.bool_())}
        return handle
    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, n_tokens int, tokens array<int>, lossless boolean")
