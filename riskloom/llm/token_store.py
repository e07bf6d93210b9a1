"""Token-id output: documents as arrays of token ids in ORC files, ordered by document id.

ORC keeps the ids with its integer run-length encoding.  Row indexes and Bloom filters on the document
id let a reader skip stripes, and stripes can be read in parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskloom.llm.support import read_table, ship_file, tokenizer_file
from riskloom.session import scratch_path

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
KEPT_PIECES = 700_000
PIECES_PER_CALL = 64
ROWS_PER_CALL = 2048
STORE_SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"
# Settings of tokenizers that ignore case and cut text into words, and how these cut plain pieces in lower case.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
WORD_END = "</w>"
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts piece by piece, for tokenizers that never join text over white space.

    A piece is what stands between blanks, tabs and line ends.  Its ids are kept, as most pieces recur.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.words = WordEncoder(self.tokenizer) if WordEncoder.suits(self.tokenizer) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all UTF-8 texts in one array, and the place where each text starts in it, with the end."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        each = pieces.flatten().dictionary_encode()
        distinct = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        found = list(map(self.known.get, distinct))
        new = self._encode_pieces([piece for piece, ids in zip(distinct, found) if ids is None])
        self.known.update(new)
        found = [new[piece] if ids is None else ids for piece, ids in zip(distinct, found)]
        ids = pa.array(found, pa.large_binary()).take(each.indices)
        _, limits, values = ids.buffers()
        limits = np.frombuffer(limits, np.int64, len(ids) + 1) // 4
        values = np.frombuffer(values, "<u4", limits[-1]) if limits[-1] else np.zeros(0, "<u4")
        return values, limits[pieces.offsets.to_numpy()]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        found, pieces = {"": b""}, list(filter(None, pieces))
        if self.words:
            plain, pieces = self.words.divide(pieces)
            found.update(zip(plain, self.words.encode(plain)))
        groups = [pieces[at:at + PIECES_PER_CALL] for at in range(0, len(pieces), PIECES_PER_CALL)]
        encoded = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            # Offsets tell which piece a token comes from.
            limits = np.cumsum([0, *(len(piece) + 1 for piece in group)])
            tokens = np.searchsorted([start for start, _ in encoding.offsets], limits).tolist()
            ids = np.array(encoding.ids, "<u4").tobytes()
            found.update((piece, ids[4 * a:4 * b]) for piece, a, b in zip(group, tokens, tokens[1:]))
        return found


class WordEncoder:
    """Encodes pieces of printable ASCII and Western letters word by word, for tokenizers with the settings above.

    Such text is already in normal form, so the tokenizer's model gets the words in lower case as they are.  Their ids
    are kept: a word recurs in other cases and beside other punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.special = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        settings = json.loads(tokenizer.to_str())
        return ([settings["normalizer"], settings["pre_tokenizer"]] == [NORMALIZER, PRE_TOKENIZER]
                and settings["model"]["type"] == "BPE" and settings["model"]["end_of_word_suffix"] == WORD_END
                and not settings["model"]["dropout"])

    def divide(self, pieces: list[str]) -> tuple[list[str], list[str]]:
        """The pieces that can be encoded here, and the others."""
        plain, others = [], []
        for piece in pieces:
            (plain if PLAIN(piece) else others).append(piece)
        text = " ".join(plain).lower()
        for token in self.special:
            if token in text:
                others += [piece for piece in plain if token in piece.lower()]
                plain = [piece for piece in plain if token not in piece.lower()]
        return plain, others

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        rows = [WORDS.findall(piece) for piece in map(str.lower, pieces)]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(rows)).difference(self.known))
        groups = [" ".join(new[at:at + PIECES_PER_CALL]) for at in range(0, len(new), PIECES_PER_CALL)]
        encoded = self.model.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(encoding.ids for encoding in encoded), "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        ids = ids.tobytes()
        self.known.update((word, ids[a:b]) for word, a, b in zip(new, [0, *ends][:len(ends)], ends, strict=True))
        known = self.known
        return [known[row[0]] if len(row) == 1 else b"".join([known[word] for word in row]) for row in rows]


def worker_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for all tasks of this Python worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_token_store(documents: DataFrame, tokenizer_path: str, path: str,
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Encode each row's whole text, append ``end_id`` and write ORC files in order of ``doc_id``.

    Null and empty texts hold the end id alone.  Rows with the same id are all written, in the order of
    their texts; null ids come first.  Only ``doc_id`` and ``text`` are read.
    """
    name = ship_file(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(SparkFiles.get(name))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                rows = batch.slice(at, ROWS_PER_CALL)
                ids, limits = encoder.encode(rows.column(1))
                ids = np.insert(ids, limits[1:], end_id)
                limits = limits + np.arange(len(limits))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), part, np.int32)), rows.column(0),
                    pa.array(start + limits[:-1]), pa.array(np.diff(limits)),
                    pa.ListArray.from_arrays(limits.astype(np.int32), ids.view("<i4"))],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"])
                start += int(limits[-1])

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, STORE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").orc(path))


def read_token_store(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Read documents back; with ``doc_ids``, stripes that cannot hold any of them are skipped."""
    store = spark.read.schema(STORE_SCHEMA).orc(path)
    return store if doc_ids is None else store.where(F.col("doc_id").isin(list(doc_ids)))


def document_starts(store: DataFrame) -> DataFrame:
    """Add ``start``: how many ids all documents before this one hold.

    The files hold running counts, so only one total per file part has to be summed up.
    """
    totals = store.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return (store.join(F.broadcast(offsets), "part")  # a row for each part written
            .withColumn("start", F.col("offset") + F.col("start_in_part")).drop("offset", "start_in_part"))


def store_digests(store: DataFrame) -> DataFrame:
    """Per document: start, number of ids, and their CRC-32 as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values, limits = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(limits[:-1], limits[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (document_starts(store).select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_output(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the whole corpus as token ids, read the files back and describe each document."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"),
                      tokenizer_path or tokenizer_file("word_bpe_49k.json"), path)
    return store_digests(read_token_store(spark, path))
