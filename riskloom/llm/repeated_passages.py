"""Substring deduplication by recompression of word sequences.

Rounds of pair naming turn each text into a shorter sequence of symbols: every symbol falls on one of two
sides by its hash, and a left symbol followed by a right one becomes a new symbol.  Names are hashes of what
they stand for, so all tasks give equal passages equal names, and inside a repeated passage the symbols are the
same everywhere.  After two rounds, the symbol over the middle word of any 13-word window depends on nothing
outside the window.  A repeated window therefore shows as a shared symbol, and only windows around shared
symbols are compared as a whole.

A run of one repeated word stays a row of single symbols, since a window may see only part of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from riskloom.llm.shared_keys import KEY_SCHEMA, among, document_id, document_key, find_shared, \
    key_rows, keys_by_document, pack_texts, small_batches, unpack_texts
from riskloom.llm.support import read_table
from riskloom.llm.words import BETWEEN_SPACES, TextBlock, cover, mix, starts_with_room, text_blocks, window_hashes

WINDOW = 13
ROUNDS = 2
REACH = 3  # words beside a symbol on which it may depend after two rounds
BLOCK_BYTES = 4 << 20


def name_symbols(hashes: np.ndarray, rows: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """First words of the symbols that are left after some rounds of pair naming."""
    starts, names = np.arange(len(hashes)), hashes
    for number in range(1, rounds + 1):
        right = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (rows[starts[:-1]] == rows[starts[1:]])
        named = names.copy()
        named[:-1][pair] = mix(names[:-1][pair] * np.uint64(0x9FB21C651E98DF25) + names[1:][pair])
        stays = np.concatenate([[True], ~pair])[:len(names)]
        starts, names = starts[stays], named[stays]
    return starts


def symbol_keys(block: TextBlock, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, number of words and key of each symbol that has its reach inside its text.

    The key names the symbol with the words around it.
    """
    starts = name_symbols(hashes, rows)
    sizes = np.diff(np.append(starts, len(hashes)))
    inside = (starts - REACH >= block.first[rows[starts]]) & (starts + sizes + REACH <= block.first[rows[starts] + 1])
    starts, sizes = starts[inside], sizes[inside]
    around = window_hashes(hashes, 2 * REACH + 1)
    return starts, sizes, mix(around[starts - REACH] + sizes.astype(np.uint64))


def _symbol_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for block in text_blocks(batch.column(1), BETWEEN_SPACES, block_bytes=BLOCK_BYTES):
            rows = block.word_rows()
            starts, _, keys = symbol_keys(block, block.hashes(), rows)
            yield key_rows(docs[block.row + rows[starts]], keys, earlier=False)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        docs = batch.column(0).to_numpy()
        for block in text_blocks(unpack_texts(batch.column(1)), BETWEEN_SPACES, block_bytes=BLOCK_BYTES):
            rows, hashes = block.word_rows(), block.hashes()
            starts, sizes, keys = symbol_keys(block, hashes, rows)
            shared = among(keys, rows[starts], batch.column(2).slice(block.row, len(block)))
            middle = cover(len(hashes), starts[shared], sizes[shared])
            windows = starts_with_room(block.first, WINDOW)
            windows = windows[middle[windows + WINDOW // 2]]
            yield key_rows(docs[block.row + rows[windows]], window_hashes(hashes, WINDOW)[windows], earlier=True)


def _kept_words(batches: Iterator[pa.RecordBatch], unchanged: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        unpacked = unpack_texts(batch.column(1))
        for block in text_blocks(unpacked, BETWEEN_SPACES):
            part = batch.slice(block.row, len(block))
            rows, hashes = block.word_rows(), block.hashes()
            windows = starts_with_room(block.first, WINDOW)
            repeated = among(window_hashes(hashes, WINDOW)[windows], rows[windows], part.column(2))
            gone = cover(len(hashes), windows[repeated], WINDOW)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.first])
            stays, limits = (~gone).tolist(), block.first.tolist()
            texts = [text if unchanged and not n else b" ".join(compress(text.split(), stays[a:b]))
                     for text, n, a, b in zip(unpacked.slice(block.row, len(block)).to_pylist(), removed.tolist(),
                                              limits, limits[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(block.first)), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), *part.columns[3:]],
                ["doc", "n_words", "n_removed", "kept_text", *part.schema.names[3:]])


def _mark_passages(texts: DataFrame, unchanged: bool) -> DataFrame:
    """Clean ``texts`` (``doc``, ``text``, any others), whose columns all come through.

    Both joins take the same columns, so Spark moves the texts once.
    """
    others = [c for c in texts.columns if c not in ("doc", "text")]
    symbols = find_shared(texts.select("doc", "text").mapInArrow(_symbol_rows, KEY_SCHEMA), earlier=False)
    texts = pack_texts(texts)
    around = (texts.join(keys_by_document(symbols, candidates=True), "doc")
              .select("doc", "text", "keys", *others))
    windows = find_shared(around.mapInArrow(_window_rows, KEY_SCHEMA), earlier=True)
    schema = StructType.fromDDL("doc long, n_words long, n_removed long, kept_text string")
    return (texts.join(keys_by_document(windows), "doc", "left").select("doc", "text", "keys", *others)
            .mapInArrow(lambda batches: _kept_words(batches, unchanged),
                        StructType([*schema.fields, *(texts.schema[c] for c in others)])))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word inside a 13-word window that a document with a smaller id has as well.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by blanks) for each row.  Words stand between blanks, tabs and line ends.  Windows are judged on
    the texts as given.  Null and empty texts have no words.  Rows that repeat an id take nothing from each other,
    and a null id counts as larger than every other.  Columns of other names are left out.
    """
    texts = documents.select(document_key(), F.col("text").cast("string"))
    return (_mark_passages(texts, unchanged=False)
            .select(document_id(), "n_words", "n_removed", "kept_text"))


def clean_documents(documents: DataFrame) -> DataFrame:
    """The same removal with all columns of ``documents``; texts that lose nothing stay as they are."""
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("others")
    cleaned = _mark_passages(documents.select(document_key(), F.col("text").cast("string"), whole), unchanged=True)
    return cleaned.select(*[F.col("kept_text").alias("text") if c == "text" else F.col(f"others.`{c}`")
                            for c in documents.columns])


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document of a corpus folder, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
