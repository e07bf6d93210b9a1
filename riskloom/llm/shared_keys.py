"""Find keys that occur in several documents, with one shuffle and without hot groups.

Each task first compares the documents it holds.  What that settles needs no further answer, and a key that
many documents share is sent on once for each piece of input, not once for each document.

Keys that only pick candidates are cut to 48 bits on the way and to 32 bits in a document's own list.  A chance
match then costs a comparison later and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.words import mix

KEY_SCHEMA = "key long, doc long, state byte"
ASKS, TELLS, SETTLED = 0, 1, 2
LAST_ID = (1 << 63) - 1


def document_key(column: str = "doc_id") -> Column:
    """Document ids without nulls; a null counts as larger than every other id."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID)).alias("doc")


def document_id() -> Column:
    """The id that :func:`document_key` was made from."""
    return F.nullif(F.col("doc"), F.lit(LAST_ID)).alias("doc_id")


def key_rows(docs: np.ndarray, keys: np.ndarray, earlier: bool) -> pa.RecordBatch:
    """Rows for :func:`find_shared` from the keys of one piece of input."""
    if not earlier:
        keys = keys >> np.uint64(16) << np.uint64(16)
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    distinct = new_key.copy()
    distinct[1:] |= docs[1:] != docs[:-1]
    docs, keys, new_key = docs[distinct], keys[distinct], new_key[distinct]
    state = np.where(new_key, ASKS, SETTLED).astype(np.int8)
    if not earlier:
        state[:-1][new_key[:-1] & ~new_key[1:]] = TELLS
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs), pa.array(state)],
                                      ["key", "doc", "state"])


def find_shared(rows: DataFrame, earlier: bool) -> DataFrame:
    """The (``doc``, ``key``) whose key other documents have too; with ``earlier``, ones with a smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_doc = None  # of the row before; it is still waiting if nothing settled it
        shared = waiting = False
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            state = batch.column(2).to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
            goes_on = last_key is not None and keys[0] == last_key
            if earlier:
                least = docs[starts]
                if goes_on:
                    least[0] = last_doc
                found = (state == SETTLED) | (docs > least[group])
                last_doc = least[-1]
            else:
                many = (np.diff(np.append(starts, len(keys))) > 1) | np.logical_or.reduceat(state > 0, starts)
                if goes_on:
                    if waiting:
                        yield pa.RecordBatch.from_arrays([pa.array([last_doc]), pa.array([last_key])], ["doc", "key"])
                    many[0] = True
                found = many[group]
                waiting, last_doc = not many[-1], docs[-1]
            last_key = keys[-1]
            yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(keys[found])], ["doc", "key"])

    # Settled rows only pass through, so they are spread out.
    target = F.when(F.col("state") == SETTLED, F.xxhash64("doc", "key")).otherwise(F.col("key"))
    return (rows.repartition(target).sortWithinPartitions("key", "doc")
            .mapInArrow(run, "doc long, key long"))


def keys_by_document(found: DataFrame, candidates: bool = False) -> DataFrame:
    """``doc`` and the list of its keys; no longer than the document."""
    key = F.shiftright("key", 32).cast("int") if candidates else F.col("key")
    return found.groupBy("doc").agg(F.collect_list(key).alias("keys"))


def among(keys: np.ndarray, rows: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Mark the keys that are in the list at their row's place in ``wanted``."""
    limits, values = _flat(wanted)
    owner = np.repeat(np.arange(len(limits) - 1, dtype=np.uint64), np.diff(limits))
    values = values.to_numpy()
    if values.dtype == np.int32:
        keys, values = keys >> np.uint64(32), values.view(np.uint32)
    salt = np.uint64(0xD6E8FEB86659FD93)
    return np.isin(mix(keys + rows.astype(np.uint64) * salt), mix(values.astype(np.uint64) + owner * salt))


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Limits from 0 and values of a list column; a null list counts as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes)]), lists.flatten()


def pack_texts(texts: DataFrame) -> DataFrame:
    """Compress the ``text`` column, so that joins move less; a null text becomes an empty one."""
    at = texts.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([compress(text or b"") for text in batch.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if k == at else c for k, c in enumerate(batch.columns)],
                                             batch.schema.names)

    rows = texts.withColumn("text", F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, rows.schema)


def unpack_texts(packed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([decompress(text) for text in packed.to_pylist()], pa.binary())


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut batches of packed texts, so that few are unpacked at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
