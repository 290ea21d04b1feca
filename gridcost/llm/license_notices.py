"""Finding license notices in texts, also with a few misspelt, missing or added characters.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece without any. Those
pieces are looked for as plain strings; only around them a regular expression with bounded errors
decides, counts the errors and gives the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.llm.text_arrays import PUNCTUATION

# Phrases that count only word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of common notices, in lower case and without punctuation.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons": "cc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under the gnu lesser general public license": "lgpl",
    "this library is free software you can redistribute it": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "under the terms of the eclipse public license": "epl",
    "distributed under the boost software license": "bsl",
    "licensed under the sil open font license": "ofl",
}
# Words that tell licenses apart; a notice that has one must have it without an error.
NAMES = {"apache", "mit", "gnu", "mozilla", "creative", "unencumbered", "lesser", "affero", "eclipse", "boost", "font"}
NAMES |= {"program", "library"}
# Labels by the first word after "SPDX-License-Identifier:".
IDENTIFIERS = {w: w for w in "apache mit bsd gpl lgpl agpl mpl cc isc epl bsl ofl unlicense".split()}
# One error for so many characters of a notice.
CHARS_PER_ERROR = 12

_FOUND = "array<struct<label: string, exact: boolean, first_word: int, last_word: int, errors: int, score: double>>"
_NAMES = ["label", "exact", "first_word", "last_word", "errors", "score"]
_IDENTIFIER = b" spdx license identifier "
_PLAIN = bytes(0x20 if b in PUNCTUATION else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Notice:
    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // CHARS_PER_ERROR
        self.names = [f" {w} ".encode() for w in text.split() if w in NAMES]
        cuts = [len(text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?be)(?:%s){e<=%d}" % (regex.escape(self.text), self.errors))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place, from left to right and apart from each other."""
        near = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                near.append((max(0, at - offset - self.errors), at - offset + len(self.text) + self.errors))
                at = text.find(piece, at + 1)
        done = 0
        for start, end in sorted(near):
            m = self.pattern.search(text, max(start, done), end)
            if m is not None and all(name in m[0] for name in self.names):
                yield m.start(), m.end(), sum(m.fuzzy_counts)
                done = m.end()


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def find_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] | None = None
) -> DataFrame:
    """``doc``, ``n_words`` and ``notices``, all places of exact phrases and of notices, for every row.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased; places are
    word numbers from 0. ``score`` is 1 less the share of wrong characters. Null has no words.
    """
    notices = NOTICES if notices is None else notices

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [_Notice(t, label) for t, label in notices.items()]
        exact = [(f" {t} ".encode(), label) for t, label in PHRASES.items()]
        for batch in batches:
            rows, n_words = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().translate(_PLAIN).split()
                n_words.append(len(words))
                plain = b" " + b" ".join(words) + b" "
                # Each word has one space before it, so a space's number is that of its word.
                spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
                number = lambda at, spaces=spaces: int(np.searchsorted(spaces, at))
                found = []
                for phrase, label in exact:
                    for at in _places(plain, phrase):
                        first = number(at)
                        found.append((label, True, first, first + phrase.count(b" ") - 2, 0, 1.0))
                for at in _places(plain, _IDENTIFIER):
                    first = number(at)
                    if first + 3 < len(words) and (label := IDENTIFIERS.get(words[first + 3].decode())):
                        found.append((label, False, first, first + 3, 0, 1.0))
                for notice in fuzzy:
                    for a, b, errors in notice.find(plain):
                        span = plain[a:b].strip(b" ")
                        first = number(plain.index(span, a)) - 1
                        score = 1 - errors / len(notice.text)
                        found.append((notice.label, False, first, first + span.count(b" "), errors, score))
                rows.append([dict(zip(_NAMES, f, strict=True)) for f in found])
            kind = pa.list_(
                pa.struct(
                    [("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int32())]
                    + [("last_word", pa.int32()), ("errors", pa.int32()), ("score", pa.float64())]
                )
            )
            columns = [batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(rows, kind)]
            yield pa.record_batch(columns, names=["doc", "n_words", "notices"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc long, n_words long, notices {_FOUND}")
