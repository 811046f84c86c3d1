"""Splitting texts into words by a table of byte values, which keeps whole UTF-8 characters together."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def word_table(digits: bool) -> bytes:
    """A byte translation that lower-cases A-Z and blanks every other ASCII character that no word holds.

    Words hold ASCII letters, all characters beyond ASCII and, if asked for, ``digits``.
    """
    def becomes(code: int) -> int:
        kept = code >= 128 or chr(code).isalpha() or digits and chr(code).isdigit()
        return (code + 32 if 65 <= code <= 90 else code) if kept else 32
    return bytes(map(becomes, range(256)))


LETTERS = word_table(digits=False)
LETTERS_AND_DIGITS = word_table(digits=True)


def bytes_of(column: pa.Array) -> Iterator[bytes]:
    """The column's texts one by one in UTF-8, null as the empty text."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def split_words(text: bytes, table: bytes = LETTERS_AND_DIGITS) -> list[bytes]:
    return text.translate(table).split()
