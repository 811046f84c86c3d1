"""One-pass XML probing for binary or text columns.

Spark's ``xpath_*`` functions fail the whole job on a malformed document and
parse the document again for every expression.  Device exports are often
truncated or carry junk, so a single streaming parse per document, run inside
an Arrow-batched pandas UDF, answers everything at once:

* whether the bytes are one well-formed XML 1.0 document in the encoding its
  declaration names (UTF-8 when none, a leading byte-order mark allowed) with
  no DOCTYPE declaration,
* the local name of the root element,
* the string value of the first element matching each configured path, or an
  attribute of it, and
* the number of elements matching each configured count path.

Paths are absolute, step names are compared by local name (prefixes and
namespaces are ignored), ``//`` is a descendant step, ``name[1]`` only matches
the first child of that name, and a last step ``@attr`` selects an attribute.
Fields are configured per root element, so one probe serves several dialects.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass, field
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Encodings that the parser reads by itself, and the first bytes of a document in UTF-32.
_READABLE = {b"utf-8", b"utf-16", b"utf-16le", b"utf-16be", b"us-ascii", b"iso-8859-1"}
_WIDE = {b"\xff\xfe\0\0": "utf-32-le", b"<\0\0\0": "utf-32-le", b"\0\0\xfe\xff": "utf-32-be", b"\0\0\0<": "utf-32-be"}
_DECLARED = re.compile(rb"""<\?xml\s[^>]*?\sencoding\s*=\s*["']([A-Za-z][A-Za-z0-9._-]*)["']""")


def as_utf8(raw: bytes) -> bytes | None:
    """The document in UTF-8 when it declares an encoding that the parser cannot read, such as Shift_JIS; else None."""
    wide = _WIDE.get(raw[:4])
    head = raw[:1024].decode(wide, "ignore").lstrip("\ufeff").encode() if wide else raw
    declared = _DECLARED.match(head)
    if declared is None or declared[1].lower() in _READABLE:
        return None
    name = declared[1].decode()
    if wide and not codecs.lookup(name).name.startswith("utf-32"):
        return None
    return raw.decode(wide or name).removeprefix("\ufeff").encode()


class _Rejected(Exception):
    """Raised from a parser callback to stop on a forbidden construct."""


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


@dataclass(frozen=True)
class _Path:
    regex: re.Pattern
    last: str
    attr: str | None


def _compile(path: str) -> _Path:
    attr = None
    body = path
    if "/@" in body:
        body, attr = body.rsplit("/@", 1)
    if not body.startswith("/"):
        raise ValueError(f"path must be absolute: {path!r}")
    parts = []
    pieces = body[1:].split("/")
    i = 0
    last = ""
    while i < len(pieces):
        step = pieces[i]
        if step == "":
            parts.append(r"(?:/[^/]+)*")
            i += 1
            continue
        m = re.fullmatch(r"([^\[\]]+)(?:\[(\d+)\])?", step)
        if not m:
            raise ValueError(f"unsupported step {step!r} in {path!r}")
        name, pos = m.group(1), m.group(2)
        last = name
        parts.append("/" + re.escape(name) + r"\[" + (pos if pos else r"\d+") + r"\]")
        i += 1
    return _Path(re.compile("".join(parts) + r"\Z"), last, attr)


@dataclass(frozen=True)
class XmlSpec:
    """What to read from each document.

    ``fields`` maps a root element local name to ``(output name, path)`` pairs;
    ``counts`` is a list of ``(output name, path)`` pairs counted for any root.
    """

    fields: dict[str, tuple[tuple[str, str], ...]] = field(default_factory=dict)
    counts: tuple[tuple[str, str], ...] = ()

    def field_names(self) -> list[str]:
        names: list[str] = []
        for pairs in self.fields.values():
            for name, _ in pairs:
                if name not in names:
                    names.append(name)
        return names

    def schema(self) -> T.StructType:
        cols = [T.StructField("wellformed", T.BooleanType(), False),
                T.StructField("root", T.StringType(), True)]
        cols += [T.StructField(n, T.StringType(), True) for n in self.field_names()]
        cols += [T.StructField(n, T.IntegerType(), True) for n, _ in self.counts]
        return T.StructType(cols)


class XmlProber:
    """Evaluates an :class:`XmlSpec` over single documents."""

    def __init__(self, spec: XmlSpec):
        self.spec = spec
        self.names = spec.field_names()
        self.by_root = {
            root: [(self.names.index(n), _compile(p)) for n, p in pairs]
            for root, pairs in spec.fields.items()
        }
        self.count_paths = [_compile(p) for _, p in spec.counts]
        self.slots = {root: {slot for slot, _ in paths} for root, paths in self.by_root.items()}

    def probe(self, data) -> tuple:
        """Return ``(wellformed, root, *fields, *counts)`` for one document."""
        n_fields = len(self.names)
        n_counts = len(self.count_paths)
        bad = (False, None) + (None,) * (n_fields + n_counts)
        if data is None:
            return bad
        if isinstance(data, str):
            raw = data.encode("utf-8")
            parser = expat.ParserCreate(encoding="UTF-8")
        else:
            raw = bytes(data)
            try:
                decoded = as_utf8(raw)
            except (LookupError, ValueError):
                return bad
            parser = expat.ParserCreate(encoding=None if decoded is None else "UTF-8")
            raw = raw if decoded is None else decoded
        if not raw:
            return bad

        values: list = [None] * n_fields
        counts = [0] * n_counts
        stack: list[str] = []
        child_seen: list[dict[str, int]] = [{}]
        open_caps: list[tuple[int, int, list[str]]] = []
        state = {"root": None, "paths": None, "index": None}

        def start(name, attrs):
            local = _local(name)
            siblings = child_seen[-1]
            pos = siblings.get(local, 0) + 1
            siblings[local] = pos
            child_seen.append({})
            stack.append(f"/{local}[{pos}]")
            if state["root"] is None:
                state["root"] = local
                paths = self.by_root.get(local, [])
                index: dict[str, list] = {}
                for slot, p in paths:
                    index.setdefault(p.last, []).append((slot, p))
                state["index"] = index
            here = None
            cands = state["index"].get(local)
            if cands:
                here = "".join(stack)
                for slot, p in cands:
                    if values[slot] is None and not any(c[1] == slot for c in open_caps) \
                            and p.regex.match(here):
                        if p.attr is None:
                            open_caps.append((len(stack), slot, []))
                        else:
                            got = ""
                            for k, v in attrs.items():
                                if _local(k) == p.attr:
                                    got = v
                                    break
                            values[slot] = got
            for i, p in enumerate(self.count_paths):
                if p.last == local:
                    if here is None:
                        here = "".join(stack)
                    if p.regex.match(here):
                        counts[i] += 1

        def end(name):
            depth = len(stack)
            while open_caps and open_caps[-1][0] == depth:
                _, slot, parts = open_caps.pop()
                values[slot] = "".join(parts)
            stack.pop()
            child_seen.pop()

        def chars(text):
            for cap in open_caps:
                cap[2].append(text)

        def doctype(*_args):
            raise _Rejected("DOCTYPE")

        parser.buffer_text = True
        parser.StartElementHandler = start
        parser.EndElementHandler = end
        parser.CharacterDataHandler = chars
        parser.StartDoctypeDeclHandler = doctype
        try:
            parser.Parse(raw, True)
        except (expat.ExpatError, _Rejected, ValueError, LookupError, UnicodeError):
            return bad
        if state["root"] is None:
            return bad
        slots = self.slots.get(state["root"], ())
        out_fields = [(v if v is not None else "") if i in slots else None
                      for i, v in enumerate(values)]
        return (True, state["root"], *out_fields, *counts)

    def probe_series(self, docs: pd.Series) -> pd.DataFrame:
        rows = [self.probe(d) for d in docs]
        cols = ["wellformed", "root"] + self.names + [n for n, _ in self.spec.counts]
        frame = pd.DataFrame.from_records(rows, columns=cols) if rows else pd.DataFrame(columns=cols)
        frame["wellformed"] = frame["wellformed"].astype(bool)
        for n, _ in self.spec.counts:
            frame[n] = pd.array(frame[n], dtype="Int32")
        for n in ["root"] + self.names:
            frame[n] = frame[n].astype(object)
        return frame


def probe_xml(spec: XmlSpec, col: Column | str) -> Column:
    """Column expression: the probe struct of ``col`` (binary or string)."""
    prober = XmlProber(spec)

    @F.pandas_udf(spec.schema())
    def _probe(docs: pd.Series) -> pd.DataFrame:
        return prober.probe_series(docs)

    # Marked non-deterministic so that the optimizer evaluates it once instead
    # of copying it into every filter and field that reads its result.
    return _probe.asNondeterministic()(F.col(col) if isinstance(col, str) else col)
