"""Identifiers of one person are linked as a plain union of exams would link them."""

from __future__ import annotations

import random
import re

import pytest
from perispark.operators.linking import link_patients

FIELDS = ("patient_id", "last_name", "first_name", "dob")


def plain_links(exams: list[tuple]) -> dict:
    exams = [e for e in exams if e[0]]
    parent = {e[0]: e[0] for e in exams}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first: dict = {}
    for identifier, *person in exams:
        marks = [int(identifier)] if re.fullmatch("[0-9]+", identifier) else []
        if all(p and p.strip() for p in person):
            marks.append((person[0].strip().lower(), person[1].strip().lower(), person[2]))
        for mark in marks:
            a, b = root(identifier), root(first.setdefault(mark, identifier))
            parent[max(a, b)] = min(a, b)
    people = {i: root(i) for i in parent}
    return {i: (p, list(people.values()).count(p), [e[0] for e in exams].count(i)) for i, p in people.items()}


def found(rows) -> dict:
    return {r.patient_id: (r.person_id, r.n_identifiers, r.n_exams) for r in rows.collect()}


def test_links_carry_over(spark):
    """Names and numbers are made up for the test."""
    rng = random.Random(4)
    chain = [e for k in range(40) for e in ((f"c{k:02}", f"N{k}", "A", "1950-01-01"), (f"c{k:02}", f" n{k + 1}\t", "a", "1950-01-01"))]
    odd = [("007", "É", "B", "1"), ("7", "E", "B", "1"), ("x", "é ", "b", "1"), ("y", "é", "b", " "), ("z", None, "b", "1"), (None, "é", "b", "1"),
           ("", "é", "b", "1"), ("7\n", "q", "q", "q"), ("0", "w", "w", "2"), ("000", "v", "v", "2")]
    loose = [(str(rng.randrange(60)), rng.choice("abcdefghijklmnop") * 2, rng.choice("rst"), "2000-02-02") for _ in range(60)]
    for exams in (chain[::-1] + odd, loose, []):
        assert found(link_patients(spark.createDataFrame(exams, ", ".join(f"{f} string" for f in FIELDS)))) == plain_links(exams)
