"""Licence scan: find licence notices in document texts, also where they are misspelt.

A phrase that may differ in k characters is cut into k + 1 pieces, one of which must then occur
unchanged.  Exact finds of the pieces give candidate places, and a bounded-error pattern verifies each
of them and reports its span and number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import read_table
from riskloom.llm.words import LETTERS_AND_DIGITS

# Names of licences: (label, phrase).
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Typical sentences of licence texts and further names: (label, phrase).
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("cc-by", "creative commons attribution"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "spdx license identifier mit"),
    ("apache", "apache 2 0"),
    ("gpl", "gnu gpl"),
    ("gpl", "gpl 2 0"),
    ("gpl", "gpl 3 0"),
    ("lgpl", "lgpl 2 1"),
    ("lgpl", "lgpl 3 0"),
    ("agpl", "agpl 3 0"),
    ("mpl", "mpl 2 0"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("isc", "isc license"),
    ("epl", "eclipse public license"),
    ("cc0", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
CHARACTERS_PER_EDIT = 8
MAX_EDITS = 4
MIN_FUZZY_LENGTH = 10
SHORT_WORD = 3  # characters; a name's words of this length must be spelt right, since one edit makes another word of them
SENTENCE_WORDS = 7  # from which a phrase is a sentence and no name

# Letters become small, and every byte outside a word becomes a blank.
_NORMAL = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if word else 0x20
                for b, word in enumerate(LETTERS_AND_DIGITS))
_MATCH = pa.struct([("label", pa.string()), ("named", pa.bool_()), ("first_word", pa.int64()),
                    ("n_words", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())])


class Match(NamedTuple):
    label: str
    named: bool
    first_word: int
    n_words: int
    edits: int
    similarity: float


class Phrase:
    """A phrase with its allowed edits, its pieces and their offsets."""

    def __init__(self, label: str, text: str, named: bool):
        self.label, self.text, self.named = label, text, named
        self.edits = 0 if len(text) < MIN_FUZZY_LENGTH else min(MAX_EDITS, len(text) // CHARACTERS_PER_EDIT)
        cuts = [round(i * len(text) / (self.edits + 1)) for i in range(self.edits + 2)]
        self.pieces = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        words = text.split()
        self.exact_words = {w for w in words if len(w) <= SHORT_WORD} if len(words) < SENTENCE_WORDS else set()
        self.pattern = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(text, literal_spaces=True)}){{e<={self.edits}}}(?![^ ])")

    def find(self, text: str) -> set[tuple[int, int, int]]:
        """(start, end, edits) of every verified place in a text of blank-separated words."""
        found = set()
        for piece, offset in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset
                end = start + len(self.text)
                if (start >= 0 and text.startswith(self.text, start) and text[start - 1:start] in ("", " ")
                        and text[end:end + 1] in ("", " ")):
                    found.add((start, end, 0))
                elif self.edits:
                    match = self.pattern.search(text, max(0, start - self.edits), end + self.edits)
                    # The window's edges are no word ends unless the text agrees.
                    if match and text[match.start() - 1:match.start()] in ("", " ") \
                            and text[match.end():match.end() + 1] in ("", " ") \
                            and self.exact_words.issubset(match[0].split()):
                        found.add((*match.span(), sum(match.fuzzy_counts)))
                at = text.find(piece, at + 1)
        exact = [(a, b) for a, b, edits in found if not edits]
        return {x for x in found if not x[2] or all(x[1] <= a or b <= x[0] for a, b in exact)}


@lru_cache(maxsize=1)
def phrases() -> list[Phrase]:
    return [Phrase(*x, True) for x in NAMES] + [Phrase(*x, False) for x in NOTICES]


def scan_text(text: bytes) -> tuple[int, list[Match]]:
    """Number of words of a UTF-8 text, and its notices in text order."""
    words = text.translate(_NORMAL).split()
    plain = b" ".join(words).decode("utf-8", "replace")
    found = []
    for phrase in phrases():
        for start, end, edits in phrase.find(plain):
            found.append(Match(phrase.label, phrase.named, plain.count(" ", 0, start),
                               plain.count(" ", start, end) + 1, edits, 1 - edits / len(phrase.text)))
    return len(words), sorted(found, key=lambda m: (m.first_word, m.label, m.n_words, m.edits))


def find_notices(documents: DataFrame) -> DataFrame:
    """Scan each row of ``documents`` (``doc_id``, ``text``; others are left out).

    Returns ``doc_id``, ``n_words`` and ``notices``: label, whether the phrase is a licence's name,
    first word (from 0), number of words, edits and similarity.  Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [scan_text(text or b"") for text in part.column(1).to_pylist()]
                notices = pa.array([[m._asdict() for m in notices] for _, notices in found], pa.list_(_MATCH))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in found], pa.int64()), notices],
                    ["doc_id", "n_words", "notices"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_words long, notices array<struct<label string, named boolean, "
                                "first_word long, n_words long, edits long, similarity double>>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places that name a licence exactly, all labels found, and the best similarity."""
    found = find_notices(read_table(spark, folder, "documents"))
    named = F.filter("notices", lambda m: m["named"] & (m["edits"] == 0))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"), "notices")
