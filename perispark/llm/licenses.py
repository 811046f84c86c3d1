"""Licence scan: notice phrases, identifier tags, and what their licence expressions ask for.

One Aho-Corasick automaton over a text's words finds the phrases of licence notices and the
tags that announce an identifier.  What follows a tag is read as a licence expression with a
shunting-yard parser: ``or`` leaves the choice, so the least demanding side counts; ``and``
joins duties, so the most demanding one does; an exception behind ``with`` relaxes its licence.

A text's ``score`` says how much its licences ask of somebody who trains on it: 0 without any
licence, 1 where use is restricted or the identifier is unknown.  Null texts count as empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perispark.llm.rows import map_rows
from perispark.llm.words import LETTERS_AND_DIGITS, bytes_of

# Notice phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that name a licence.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
    "all rights reserved": "reserved",
}
# Tags that a licence expression follows.
TAGS = ("spdx license identifier", "spdx license expression", "packagelicensedeclared", "packagelicenseconcluded")

# What each label asks for: 0 nothing, 0.2 a notice, 0.5 shared changes, 0.8 shared works, 1 restricted use.
DEMANDS = {
    "cc0": 0.0, "unlicense": 0.0, "apache": 0.2, "bsd": 0.2, "cc-by": 0.2, "isc": 0.2, "mit": 0.2, "zlib": 0.2,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5, "cc-by-sa": 0.8, "gpl": 0.8, "agpl": 1.0, "cc-by-nc": 1.0, "cc-by-nd": 1.0,
    "reserved": 1.0,
}
# The most that a licence with an exception asks for.
RELAXED = 0.5

TOKEN = re.compile(rb"[ \t\"'=:]*([()]|[a-z0-9][a-z0-9.+_-]*)")
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PRIORITY = {"or": 1, "and": 2, "with": 3}


@dataclass
class Demand:
    """What a licence or an expression asks for, and the labels it names."""

    score: float = 0.0
    labels: set[str] = field(default_factory=set)


def licence_of(identifier: str) -> Demand:
    """The demand of a lower-case licence identifier such as ``gpl-2.0-only``; 1 for unknown ones."""
    names = [n for n in DEMANDS if identifier == n or identifier.startswith(f"{n}-")]
    name = max(names, key=len, default=None)
    return Demand(1.0 if name is None else DEMANDS[name], {name} if name else set())


def join_demands(operator: str, one: Demand, other: Demand) -> Demand:
    if operator == "with":
        return Demand(min(one.score, RELAXED), one.labels)
    choose = min if operator == "or" else max
    return Demand(choose(one.score, other.score), one.labels | other.labels)


def expression_tokens(text: bytes, at: int) -> list[str]:
    """The lower-case tokens of the expression at ``at``, as far as each can follow the one before on its line."""
    tokens, open_brackets, complete = [], 0, False
    while m := TOKEN.match(text, at):
        token = m[1].decode()
        # Behind a complete part comes an operator or a closing bracket, else an identifier or an opening one.
        if complete != (token in PRIORITY or token == ")") or token == ")" and not open_brackets:
            break
        open_brackets += (token == "(") - (token == ")")
        complete = token not in PRIORITY and token != "("
        tokens.append(token)
        at = m.end()
    while tokens and (tokens[-1] in PRIORITY or tokens[-1] == "("):
        tokens.pop()
    return tokens


def evaluate(tokens: list[str]) -> Demand:
    """The demand of a licence expression; brackets left open end with it, and no tokens ask for nothing."""
    values: list[Demand] = []
    waiting: list[str] = []

    def apply(until: int) -> None:
        while waiting and waiting[-1] != "(" and PRIORITY[waiting[-1]] >= until:
            other = values.pop()
            values.append(join_demands(waiting.pop(), values.pop(), other))
    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            apply(0)
            waiting.pop()
        elif token in PRIORITY:
            apply(PRIORITY[token])
            waiting.append(token)
        else:
            values.append(licence_of(token))
    while waiting:
        apply(0)
        if waiting:
            waiting.pop()
    return values[0] if values else Demand()


@dataclass
class Scan:
    """What a text holds: words, first words of all base phrases, labels of those, all labels and the score."""

    n_words: int
    places: list[int]
    base: set[str]
    labels: set[str]
    score: float


class LicenceScanner:
    """The automaton over words, each written with a blank on both sides."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        kinds = [(BASE_PHRASES, "base"), (MORE_PHRASES, "more"), (dict.fromkeys(TAGS, ""), "tag")]
        for phrases, kind in kinds:
            for phrase, label in phrases.items():
                self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, phrase.count(" ") + 1, kind, label))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> Scan:
        words = text.translate(LETTERS_AND_DIGITS).split()
        # One character per byte, so that places in the string are places in the bytes.
        joined = b" %b " % b" ".join(words)
        found = Scan(len(words), [], set(), set(), 0.0)
        hits = list(self.automaton.iter(joined.decode("latin-1")))
        if not hits:
            return found
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        tags = []
        for end, (length, n_words, kind, label) in hits:
            word = int(np.searchsorted(blanks, end - length))
            if kind == "tag":
                tags.append(word + n_words - 1)
                continue
            if kind == "base":
                found.places.append(word)
                found.base.add(label)
            found.labels.add(label)
            found.score = max(found.score, DEMANDS[label])
        if tags:
            lower, at, before = text.lower(), WORD.finditer(text.lower()), -1
            for word in sorted(set(tags)):
                last = next(islice(at, word - before - 1, None))
                before = word
                demand = evaluate(expression_tokens(lower, last.end()))
                found.labels |= demand.labels
                found.score = max(found.score, demand.score)
        return found


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: words, places of the base phrases, labels and ``score``."""
    def make():
        scanner = LicenceScanner()

        def handle(batch: pa.RecordBatch) -> dict:
            found = [scanner.scan(t) for t in bytes_of(batch["text"])]
            joined = lambda labels: pa.array([",".join(sorted(x)) for x in labels], pa.string())
            return {"doc_id": batch["doc_id"], "n_words": pa.array([f.n_words for f in found], pa.int64()),
                    "n_base": pa.array([len(f.places) for f in found], pa.int64()),
                    "first_word": pa.array([min(f.places, default=None) for f in found], pa.int64()),
                    "last_word": pa.array([max(f.places, default=None) for f in found], pa.int64()),
                    "base_labels": joined(f.base for f in found), "labels": joined(f.labels for f in found),
                    "score": pa.array([f.score for f in found], pa.float64())}
        return handle
    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, n_words long, n_base long, first_word long, "
                    "last_word long, base_labels string, labels string, score double")
