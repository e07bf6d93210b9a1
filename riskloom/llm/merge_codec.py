"""Byte-pair encoding and decoding of whole documents.

A text is cut at special tokens, then into chunks at white space, then into the vocabulary's
pre-tokens.  Each pre-token's bytes form a doubly linked list of symbols; a priority queue holds the
possible merges by rank and position, and entries whose symbols have changed since are skipped.
Decoding concatenates the vocabulary's byte strings.

A chunk's ids depend on nothing around it, so each Python worker keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import read_table, ship_file, tokenizer_file

KEPT_STRINGS = 700_000
KEPT_CHARACTERS = 64

_WHITE = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# White space goes to the next chunk only as one blank right before it.
_CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
# Where none of these occurs inside, every blank begins a chunk, and splitting at blanks is enough.
_BLANK_BESIDE_WHITE = [pair for code in range(0x3001) if re.match(f"[{_WHITE}]", chr(code))
                       for pair in dict.fromkeys((" " + chr(code), chr(code) + " "))]
_PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _characters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeCodec:
    """Encoder and decoder of one byte-level vocabulary file (JSON with vocab and merges)."""

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        to_byte = _characters_of_bytes()
        ids = settings["model"]["vocab"]
        strings = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        strings |= {i: text.encode() for text, i in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.byte_ids = [0] * 256
        for character, byte in to_byte.items():
            self.byte_ids[byte] = ids[character]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(settings["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        self.split_special = (
            re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special else None)
        self.known_tokens = _Known(self.encode_token)
        self.known_after_blank = _Known(lambda chunk: self.encode_chunk(" " + chunk))

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the symbols of one pre-token, lowest rank and leftmost first."""
        merges = self.merges
        n = len(symbols)
        queue = [(found[0], at, symbols[at], symbols[at + 1], found[1]) for at in range(n - 1)
                 if (found := merges.get((symbols[at], symbols[at + 1])))]
        if not queue:
            return symbols
        heapify(queue)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            _, at, left, right, merged = heappop(queue)
            after = following[at]
            if symbols[at] != left or after >= n or symbols[after] != right:
                continue  # one of the two has been merged with another symbol
            symbols[at], symbols[after] = merged, -1
            following[at] = after = following[after]
            if after < n:
                preceding[after] = at
                if found := merges.get((merged, symbols[after])):
                    heappush(queue, (found[0], at, merged, symbols[after], found[1]))
            before = preceding[at]
            if before >= 0 and (found := merges.get((symbols[before], merged))):
                heappush(queue, (found[0], before, symbols[before], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of one chunk as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known_tokens.__getitem__, _PRE_TOKENS.findall(chunk)))

    def encode_token(self, token: str) -> bytes:
        """Ids of one pre-token, whose bytes are merged as far as the ranks allow."""
        ids = self.merge([self.byte_ids[b] for b in token.encode()])
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.split_special.split(text) if self.split_special else [text]
        return b"".join(self.special[piece].to_bytes(4, "little") if at % 2
                        else self._encode_plain(piece) for at, piece in enumerate(pieces))

    def _encode_plain(self, text: str) -> bytes:
        if text[:1] == " " or text[-1:] == " " or any(pair in text for pair in _BLANK_BESIDE_WHITE):
            return b"".join(map(self.encode_chunk, _CHUNKS.findall(text)))
        first, *others = text.split(" ")
        return self.encode_chunk(first) + b"".join(map(self.known_after_blank.__getitem__, others))

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of the text that the ids stand for."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Known(dict):
    """Ids of the strings met so far, emptied when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= KEPT_CHARACTERS:
            if len(self) >= KEPT_STRINGS:
                self.clear()
            self[text] = ids
        return ids


@lru_cache(maxsize=1)
def load_codec(path: str) -> MergeCodec:
    """The codec of a vocabulary file, read once per process."""
    with open(path, encoding="utf-8") as file:
        return MergeCodec(file.read())


def encode_and_decode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode each text and decode the ids again.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded``
    (the text read back from them) for each row.  A null or empty text gives no ids and an empty
    text.  Rows stand for themselves, so repeated rows and ids give repeated results; other columns
    are left out.  A special token's string inside a text becomes that token.
    """
    name = ship_file(documents.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = pa.array(map(codec.decode, ids), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded],
                                                 ["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def round_trip_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: its number of tokens and SHA-256 digests of its ids and of its decoded text."""
    return encode_and_decode(documents, vocabulary_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document of a corpus folder."""
    return round_trip_digests(read_table(spark, folder, "documents"),
                              vocabulary_path or tokenizer_file("byte_bpe_50k.json"))
