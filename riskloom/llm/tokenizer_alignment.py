"""Alignment of two tokenizers' ids on the same texts.

Both token lists of a text end at byte offsets.  An offset where both have an end is a shared cut.  Alignment divides
and conquers: find a shared cut near the middle by bisection, do the same on both sides, and stop where no cut is
left.  What lies between two cuts is a group, and its tokens are linked with each other.

A blank between two characters that are not white space is always a shared cut, so texts are first split there, and
each worker keeps the aligned pieces it has met.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import read_table, ship_file, tokenizer_file
from riskloom.session import scratch_path

BLOCK_CHARACTERS = 1 << 20
CHUNK_CHARACTERS = 32 << 20
KEPT_PIECES = 400_000
KEPT_CHARACTERS = 64

_PIECES = re.compile(r"(?<=\S) (?=\S)")
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK_SCHEMA = ("chunk long, doc_ids array<long>, counts binary, groups_sha256 array<string>, sizes binary, "
                "pairs binary, times binary")


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Positions in ``ends_a`` of the ends that are in ``ends_b`` too, found by halving intervals.

    Both lists ascend.  ``limits`` are the positions at which texts begin, and one more at the end; the last end of
    every text is shared.  All open intervals take a step at a time: each looks for a shared end close to its middle,
    farther out each time it finds none, and gives way to its two halves or is done.
    """
    cuts = [limits[1:] - 1]
    low, high = limits[:-1], limits[1:] - 1
    reach = np.ones(len(low), np.int64)
    while True:
        open_ = low < high
        low, high, reach = low[open_], high[open_], reach[open_]
        if not len(low):
            return np.sort(np.concatenate(cuts))
        middle = (low + high) // 2
        begin, end = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        starts = np.cumsum(end - begin) - (end - begin)
        owner = np.repeat(np.arange(len(low)), end - begin)
        tried = np.arange(len(owner)) - starts[owner] + begin[owner]
        shared = ends_b[np.searchsorted(ends_b, ends_a[tried])] == ends_a[tried]
        # The distance stands above the position, so the least value is the nearest shared end.
        nearest = np.where(shared, np.abs(tried - middle[owner]) << 32 | tried, np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(nearest, starts)
        found = nearest < np.iinfo(np.int64).max
        cut = nearest[found] & 0xFFFFFFFF
        cuts.append(cut)
        wider = ~found & ((begin > low) | (end < high))
        once = np.ones(len(cut), np.int64)
        low, high, reach = (np.concatenate(x) for x in (
            (low[found], cut + 1, low[wider]), (cut, high[found], high[wider]), (once, once, 4 * reach[wider])))


class Aligner:
    """Aligns a byte-level BPE vocabulary (A, a JSON file) with a sentence-piece BPE model (B)."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            settings = json.load(file)
        # Printable bytes stand for themselves in the vocabulary, the others for characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in byte_of)}
        special = {token["content"] for token in settings["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.model_a = tiktoken.Encoding("byte-level", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.model_b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.model_b.id_to_piece(i) for i in range(self.model_b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("pieces that hold a blank inside cannot be aligned word by word")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes_a[i] = len(token)
        self.sizes_b = np.array([len(b) for b in self.bytes_b], np.int64)
        self.n_ids = max(len(self.sizes_a), len(self.sizes_b))
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.n_ids)]
        self.written_sizes = np.array([len(w) for w in self.written], np.int64)
        self.known: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    def align(self, texts: list[str]) -> list[tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]:
        """For each text its counts, written groups, distinct linked id pairs (A's id above B's) and their numbers."""
        split = [_PIECES.split(text) if text else [] for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known.clear()
            new = distinct
        self._learn(list(new))
        out = []
        for own in split:
            parts = [self.known[piece] for piece in own]
            if not parts or None in parts:
                out.append((np.zeros(len(COUNTS), np.int64), b"", np.empty(0, np.int64), np.empty(0, np.int64)))
                continue
            groups, links, counts = (b"".join(part) for part in zip(*parts))
            pairs, times = np.frombuffer(links, np.int64).reshape(-1, 2).T
            order = np.argsort(pairs)
            pairs = pairs[order]
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            times = np.add.reduceat(times[order], first)
            counts = np.frombuffer(counts, np.int64).reshape(-1, 3).sum(axis=0)
            out.append((np.append(counts, times.sum()), groups[:-1], pairs[first], times))
        for piece in new:
            if len(piece) > KEPT_CHARACTERS:
                del self.known[piece]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Encode and align pieces, each with a blank before it."""
        ids_a = [self.model_a.encode_ordinary(" " + piece) for piece in pieces]
        ids_b = self.model_b.encode(pieces, num_threads=1)
        sound = [b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + piece.encode() for piece, ids in zip(pieces, ids_b)]
        self.known.update((piece, None) for piece, good in zip(pieces, sound) if not good)
        pieces, ids_a, ids_b = ([x for x, good in zip(xs, sound) if good] for xs in (pieces, ids_a, ids_b))
        if not pieces:
            return
        limits_a, limits_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        a, b = (np.fromiter((i for own in ids for i in own), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts = shared_cuts(ends_a, ends_b, limits_a)
        group_a, group_b = np.searchsorted(cuts, np.arange(len(a))), np.searchsorted(ends_a[cuts], ends_b)
        first_group = np.searchsorted(cuts, limits_a)  # of each piece, and one more

        # All groups in writing: A's ids, a bar, B's ids, a semicolon.
        mark_a = np.append(group_a[1:] != group_a[:-1], True) * self.n_ids
        mark_b = np.append(group_b[1:] != group_b[:-1], True) * 2 * self.n_ids
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        tokens = np.concatenate([a + mark_a, b + mark_b])[order]
        text = b"".join(map(self.written.__getitem__, tokens.tolist()))
        text_limits = np.concatenate([[0], np.cumsum(self.written_sizes[tokens])])[limits_a + limits_b]

        links, link_groups = _links(group_a, a, group_b, b, len(cuts))
        link_bytes = links.tobytes()
        link_limits = np.searchsorted(link_groups, first_group) * 16
        counts = np.stack([np.diff(limits_a), np.diff(limits_b), np.diff(first_group)], axis=1).tobytes()
        text_limits, link_limits = text_limits.tolist(), link_limits.tolist()
        for k, piece in enumerate(pieces):
            self.known[piece] = (text[text_limits[k]:text_limits[k + 1]], link_bytes[link_limits[k]:link_limits[k + 1]],
                                 counts[24 * k:24 * k + 24])


def _links(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct id pairs with the number of token pairs they stand for, and their groups."""
    def distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found, times = np.unique(groups << 32 | ids, return_counts=True)
        sizes = np.bincount(found >> 32, minlength=n_groups)
        return found & 0xFFFFFFFF, times, sizes, np.cumsum(sizes) - sizes

    (a, times_a, size_a, start_a), (b, times_b, size_b, start_b) = distinct(group_a, a), distinct(group_b, b)
    sizes = size_a * size_b
    owner = np.repeat(np.arange(n_groups), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    from_a, from_b = start_a[owner] + at // size_b[owner], start_b[owner] + at % size_b[owner]
    return np.stack([a[from_a] << 32 | b[from_b], times_a[from_a] * times_b[from_b]], axis=1), owner


@lru_cache(maxsize=1)
def load_aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two vocabulary files, read once per process."""
    return Aligner(path_a, path_b)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, byte plane by byte plane."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _texts(column: pa.Array) -> Iterator[list[str]]:
    """A text column in lists of a bounded number of characters, or of one longer text."""
    taken, size = [], 0
    for text in column:
        taken.append(text.as_py() or "")
        size += len(taken[-1])
        if size >= BLOCK_CHARACTERS:
            yield taken
            taken, size = [], 0
    if taken:
        yield taken


def _aligned_chunks(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Aligned documents, many in a row, with their distinct id pairs packed one after another."""
    name_a, name_b = (ship_file(documents.sparkSession, path) for path in (path_a, path_b))

    def row(chunk: int, doc_ids: list, found: list) -> pa.RecordBatch:
        counts, digests, sizes, pairs, times = zip(*found)
        values = [chunk, doc_ids, _pack(np.concatenate(counts)), digests, _pack(np.array(sizes)),
                  _pack(np.concatenate(pairs)), _pack(np.concatenate(times))]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.string()), *[pa.binary()] * 3]
        names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(SparkFiles.get(name_a), SparkFiles.get(name_b))
        chunk = TaskContext.get().partitionId() << 32
        doc_ids, found, size = [], [], 0
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in _texts(batch.column(1)):
                for counts, groups, pairs, times in aligner.align(texts):
                    found.append((counts, hashlib.sha256(groups).hexdigest() if groups else "", len(pairs), pairs, times))
                doc_ids += ids[at:at + len(texts)]
                at += len(texts)
                size += sum(map(len, texts))
                if size >= CHUNK_CHARACTERS:
                    yield row(chunk, doc_ids, found)
                    chunk, doc_ids, found, size = chunk + 1, [], [], 0
        if found:
            yield row(chunk, doc_ids, found)

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, CHUNK_SCHEMA))


def _pairs_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, packed in zip(*(c.to_pylist() for c in batch.columns)):
            pairs, n_docs = np.unique(_unpack(packed), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(n_docs)],
                                             ["chunk", "pair", "n_docs"])


def _judged(chunk: pa.Table, scores: pa.Table) -> pa.Table:
    """The documents of one chunk with the corpus-wide counts of their links."""
    row = chunk.to_pylist()[0]
    counts = _unpack(row["counts"]).reshape(-1, len(COUNTS))
    sizes, pairs, times = (_unpack(row[name]) for name in ("sizes", "pairs", "times"))
    keys = scores.column("pair").to_numpy()
    order = np.argsort(keys)
    at = order[np.searchsorted(keys[order], pairs)] if len(pairs) else pairs
    limits = np.concatenate([[0], np.cumsum(sizes)])
    sums = [np.diff(np.concatenate([[0], np.cumsum(scores.column(name).to_numpy(zero_copy_only=False)[at] * times)])[limits])
            for name in ("best", "n_docs")]
    return pa.table([pa.array(row["doc_ids"], pa.int64()), *map(pa.array, counts.T), *map(pa.array, sums),
                     pa.array(row["groups_sha256"], pa.string())],
                    ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Link the tokens of two tokenizers on each text and weigh the links by the whole corpus.

    Reads ``doc_id`` and ``text``; A encodes a blank and the text, B the text with the blank it adds itself.  Special
    tokens' strings are plain text.  Returns for each row

    - ``n_a``, ``n_b``: tokens; ``n_groups``: groups between shared cuts; ``n_links``: token pairs that share a group
    - ``n_best``: links whose id pair is the most frequent one of its A id, ties included
    - ``count_sum``: over all links, the number of documents that hold the id pair linked
    - ``groups_sha256``: digest of all groups in writing, as ``a1,a2|b1;a3|b2,b3``

    A null or empty text, and one that a tokenizer does not give back unchanged, has no tokens: its numbers are 0 and
    its digest is empty.  Repeated rows count as documents of their own; other columns are left out.  A text is held
    whole, with about 100 bytes for each of its tokens.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "aligned-chunks")
    _aligned_chunks(documents, path_a, path_b).write.parquet(path)
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)

    # A pair comes once for each chunk of documents, not once for each document.
    held = chunks.select("chunk", "pairs").mapInArrow(_pairs_of_chunks, "chunk long, pair long, n_docs long")
    totals = held.groupBy("pair").agg(F.sum("n_docs").alias("n_docs")).withColumn("a", F.shiftright("pair", 32))
    highest = totals.groupBy("a").agg(F.max("n_docs").alias("highest"))
    totals = totals.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).cast("long").alias("best"))
    scores = held.select("chunk", "pair").join(totals, "pair")
    return (chunks.groupBy("chunk").cogroup(scores.groupBy("chunk")).applyInArrow(
        _judged, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def alignment_report(spark: SparkSession, folder: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Align a byte-level and a sentence-piece vocabulary on every document of a corpus folder."""
    return align_tokenizers(read_table(spark, folder, "documents"), path_a or tokenizer_file("byte_bpe_50k.json"),
                            path_b or tokenizer_file("piece_bpe_32k.model"))
