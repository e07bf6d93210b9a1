"""Exact removal of repeated byte strings with sorted suffixes.

Every 50-byte string has an anchor, the 16-byte string inside it with the smallest hash, so equal strings have
equal anchors at the same distance.  Anchors that several documents share are gathered with the text around
them.  The texts that follow an anchor are sorted as suffixes, and so are the reversed texts before it.  The
common prefix of neighbours in these two orders tells which documents agree how far on each side, and thus which
50-byte strings occur in a document with a smaller id.  Contexts that a smaller document has unchanged are
settled by a first comparison and not sorted again.

Suffixes are sorted deep-shallow: a multikey sort over machine words to a shallow depth, then a blind trie for
each group that still agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.shared_keys import KEY_SCHEMA, among, document_id, document_key, find_shared, \
    key_rows, keys_by_document, pack_texts, small_batches, unpack_texts
from riskloom.llm.support import read_table
from riskloom.llm.words import cover, hash_spans, mix, text_bytes

LENGTH = 50
ANCHOR = 16
BEFORE = LENGTH - ANCHOR  # how far a string can begin before its anchor
SHALLOW_WORDS = 2
BLOCK_BYTES = 4 << 20
SORTED_AT_ONCE = 50_000
CONTEXT_SCHEMA = "key long, doc long, before int, context binary"
HASHED_AT_ONCE = 1 << 15  # strings, so that the arrays stay in a processor's cache
HASH_FACTOR = np.uint64(0x9FB21C651E98DF25)
SECOND_FACTOR = np.uint64(0xD1342543DE82EF95)


def _words_at_each_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy."""
    data = np.ascontiguousarray(data)
    return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))


def _anchor_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * HASH_FACTOR + second * SECOND_FACTOR)


def _anchor_places(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string of ``data``, where its anchor begins."""
    words = _words_at_each_byte(data).copy()
    hashes = _anchor_hashes(words[:-8], words[8:])
    # The position fills the low bits, so the least value also tells where it is; the first wins a tie.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = BEFORE + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = len(data) - LENGTH + 1
    least = np.minimum(least[:n], least[width - span:width - span + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int32)


class Anchors:
    """The anchors of some texts that lie one after another in ``data``.

    Strings that begin from ``low`` to ``high`` have their anchor at ``at``; ``row`` is their text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        n = len(data) - LENGTH + 1
        if n <= 0:
            self.at = self.low = self.high = self.row = np.empty(0, np.int64)
            self.keys = np.empty(0, np.uint64)
            return
        anchor = np.empty(n, np.int32)
        for begin in range(0, n, HASHED_AT_ONCE):
            end = min(n, begin + HASHED_AT_ONCE)
            anchor[begin:end] = _anchor_places(data[begin:end + LENGTH - 1]) + begin
        inside = np.ones(n, bool)
        beyond = (offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()  # these strings run over a text's end
        inside[beyond[(beyond >= 0) & (beyond < n)]] = False
        # Strings that follow each other and share their anchor go together; texts are apart by strings left out.
        same = (anchor[1:] == anchor[:-1]) & inside[1:] & inside[:-1]
        self.low = np.flatnonzero(inside & ~np.concatenate([[False], same]))
        self.high = np.flatnonzero(inside & ~np.concatenate([same, [False]]))
        self.at = anchor[self.low].astype(np.int64)
        self.row = np.searchsorted(offsets, self.low, side="right") - 1
        words = _words_at_each_byte(data)
        self.keys = _anchor_hashes(words[self.at], words[self.at + 8])

    def context_keys(self) -> np.ndarray:
        """A hash of each anchor's text, from the first string's begin to the last one's end."""
        return mix(hash_spans(self.data, self.low, self.high + LENGTH) + (self.at - self.low).astype(np.uint64))


def anchor_blocks(column: pa.Array) -> Iterator[tuple[int, Anchors]]:
    """Pieces of a text column, as the row they begin at and their anchors."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, Anchors(data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row])
        row = upto


def blind_trie_order(texts: list[bytes]) -> list[int]:
    """Positions of equally long texts in sorted order.

    A node holds the depth at which its texts part and a branch for each byte there.  A text goes down by those
    bytes alone, is compared once with the text it arrives at, and is hung in where the two part.
    """
    same: dict[bytes, list[int]] = {}
    for at, text in enumerate(texts):
        same.setdefault(text, []).append(at)
    distinct = list(same)
    root: int | tuple[int, dict] = 0
    for new, text in enumerate(distinct[1:], 1):
        node = root
        while not isinstance(node, int):
            node = node[1].get(text[node[0]], next(iter(node[1].values())))
        other = distinct[node]
        depth = next(k for k, (a, b) in enumerate(zip(text, other)) if a != b)
        parent, node = None, root
        while not isinstance(node, int) and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        if not isinstance(node, int) and node[0] == depth:
            node[1][text[depth]] = new
            continue
        part = (depth, {other[depth]: node, text[depth]: new})
        if parent is None:
            root = part
        else:
            parent[1][text[parent[0]]] = part
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, int):
            order += same[distinct[node]]
        else:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return order


def sort_suffixes(groups: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``texts`` (bytes) inside each group, and common prefixes with the row before."""
    size = -(-texts.shape[1] // 8) * 8
    padded = np.zeros((len(texts), size), np.uint8)
    padded[:, :texts.shape[1]] = texts
    words = padded.view(">u8").astype(np.uint64)
    shallow = [words[:, k] for k in range(min(SHALLOW_WORDS, words.shape[1]))]
    order = np.lexsort([*shallow[::-1], groups])
    parts = np.zeros(len(order), bool)
    parts[:1] = True
    for column in (groups, *shallow):
        parts[1:] |= column[order[1:]] != column[order[:-1]]
    starts = np.flatnonzero(parts)
    ends = np.append(starts[1:], len(order))
    # Groups that agree to the shallow depth but not to the end are left to the tries.
    differ = np.zeros(len(order), bool)
    differ[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1) & ~parts[1:]
    deep = np.logical_or.reduceat(differ, starts) if len(starts) else starts
    for low, high in zip(starts[deep].tolist(), ends[deep].tolist()):
        members = order[low:high]
        order[low:high] = members[blind_trie_order([texts[m].tobytes() for m in members])]
    common = np.zeros(len(order), np.int64)
    unequal = texts[order[1:]] != texts[order[:-1]]
    common[1:] = np.where(unequal.any(axis=1), unequal.argmax(axis=1), texts.shape[1])
    common[1:][groups[order[1:]] != groups[order[:-1]]] = -1
    return order, common


def smaller_holders(keys: np.ndarray, docs: np.ndarray, before: np.ndarray, contexts: pa.Array) -> np.ndarray:
    """For each context, a bit mask of its strings that a document with a smaller id has too.

    Bit k stands for the string that begins k bytes after the context does.
    """
    data, offsets = text_bytes(contexts)
    data = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    anchor = offsets[:-1] + BEFORE + before
    after = data[anchor[:, None] + np.arange(ANCHOR, LENGTH)]
    ahead = data[anchor[:, None] - 1 - np.arange(BEFORE)]
    # Bytes beyond the context belong to its neighbours.
    after[np.arange(ANCHOR, LENGTH) >= (np.diff(offsets) - before)[:, None]] = 0
    ahead[np.arange(BEFORE) >= before[:, None]] = 0
    classes = []
    for texts in (ahead, after):
        order, common = sort_suffixes(keys, texts)
        classes.append((order, common))

    def agreeing(side: int, depth: int) -> np.ndarray:
        order, common = classes[side]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(common < depth)
        return out

    masks = np.zeros(len(keys), np.int64)
    last = np.diff(offsets) - LENGTH  # begin of the last string, counted from the context's
    for distance in range(BEFORE + 1):
        at = before - distance
        members = np.flatnonzero((at >= 0) & (at <= last))
        if not len(members):
            continue
        both = (agreeing(0, distance)[members] << 32) | agreeing(1, BEFORE - distance)[members]
        order = np.lexsort((docs[members], both))
        starts = np.flatnonzero(np.concatenate([[True], both[order[1:]] != both[order[:-1]]]))
        least = np.repeat(docs[members][order[starts]], np.diff(np.append(starts, len(order))))
        repeated = members[order[docs[members][order] > least]]
        masks[repeated] |= np.int64(1) << at[repeated]
    return masks


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for row, anchors in anchor_blocks(batch.column(1)):
            yield key_rows(docs[row + anchors.row], anchors.keys, earlier=False)


def _name_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of shared anchors by name."""
    for batch in small_batches(batches):
        docs = batch.column(0).to_numpy()
        for row, a in anchor_blocks(unpack_texts(batch.column(1))):
            shared = np.flatnonzero(among(a.keys, a.row, batch.column(2).slice(row, len(a.offsets) - 1)))
            names = a.context_keys()[shared]
            # A text that repeats itself sends each context once.
            once = np.unique(names + a.row[shared].astype(np.uint64) * HASH_FACTOR, return_index=True)[1]
            shared, names = shared[once], names[once]
            yield pa.RecordBatch.from_arrays([pa.array(a.keys[shared].view(np.int64)), pa.array(names.view(np.int64)),
                                              pa.array(docs[row + a.row[shared]])], ["anchor", "key", "doc"])


def _compare_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell contexts that a smaller document has unchanged from those whose suffixes must be sorted.

    The rows come by anchor, name and document.  An anchor with one context alone needs no more.
    """
    last_anchor = last_name = first_doc = None
    alone = False  # the last anchor has had one name so far, and its first row waits
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, names, docs = (c.to_numpy() for c in batch.columns)
        new_anchor = np.concatenate([[anchors[0] != last_anchor], anchors[1:] != anchors[:-1]])
        new_name = new_anchor | np.concatenate([[names[0] != last_name], names[1:] != names[:-1]])
        starts = np.flatnonzero(new_name)
        least = np.concatenate([[first_doc if first_doc is not None else docs[0]], docs[starts]])[np.cumsum(new_name)]
        group = np.cumsum(new_anchor)
        several = np.bincount(group, new_name, minlength=group[-1] + 1) > 1
        goes_on = group[0] == 0
        if goes_on and new_name[group == 0].any():
            several[0] = True
            if alone:
                yield pa.RecordBatch.from_arrays([pa.array([first_doc]), pa.array([last_name]), pa.array([False])],
                                                 ["doc", "key", "whole"])
        elif goes_on:
            several[0] = not alone
        whole = docs > least
        first = new_name & several[group]
        found = whole | first
        yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(names[found]), pa.array(whole[found])],
                                         ["doc", "key", "whole"])
        alone, last_anchor, last_name, first_doc = not several[group[-1]], anchors[-1], names[-1], least[-1]


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the contexts that are still open."""
    for batch in small_batches(batches):
        docs = batch.column(0).to_numpy()
        for row, a in anchor_blocks(unpack_texts(batch.column(1))):
            names = a.context_keys()
            open_ = np.flatnonzero(among(names, a.row, batch.column(2).slice(row, len(a.offsets) - 1)))
            open_ = open_[np.unique(names[open_] + a.row[open_].astype(np.uint64) * HASH_FACTOR, return_index=True)[1]]
            low, sizes = a.low[open_], a.high[open_] + LENGTH - a.low[open_]
            limits = np.concatenate([[0], np.cumsum(sizes)])
            taken = a.data[np.repeat(low - limits[:-1], sizes) + np.arange(limits[-1])]
            contexts = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(taken)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.keys[open_].view(np.int64)), pa.array(docs[row + a.row[open_]]),
                 pa.array((a.at[open_] - low).astype(np.int32)), contexts], ["key", "doc", "before", "context"])


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def settle(table: pa.Table) -> pa.RecordBatch:
        keys, docs, before = (table.column(k).to_numpy() for k in range(3))
        contexts = table.column(3).combine_chunks()
        masks = smaller_holders(keys, docs, before.astype(np.int64), contexts)
        data, offsets = text_bytes(contexts)
        names = mix(hash_spans(data, offsets[:-1], offsets[1:]) + before.astype(np.uint64)).view(np.int64)
        found = masks != 0
        return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (docs, names, masks)], ["doc", "key", "mask"])

    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        if rows < SORTED_AT_ONCE:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table.column(0).to_numpy()
        upto = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if upto:
            yield settle(table.slice(0, upto))
            waiting, rows = table.slice(upto).to_batches(), rows - upto
    if rows:
        yield settle(pa.Table.from_batches(waiting))


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        for row, a in anchor_blocks(unpack_texts(batch.column(1))):
            part = batch.slice(row, len(a.offsets) - 1)
            names = a.context_keys()
            held = np.flatnonzero(among(names, a.row, part.column(2)))
            masks = [dict(zip(k or (), m or ())) for k, m in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            found = np.array([masks[r][k] for r, k in zip(a.row[held].tolist(), names[held].view(np.int64).tolist())], np.int64)
            # Bits past the context's last string mean nothing.
            bits = (found[:, None] >> np.arange(BEFORE + 1)) & (np.arange(BEFORE + 1) <= (a.high - a.low)[held][:, None])
            which, offset = np.nonzero(bits)
            gone = cover(len(a.data), a.low[held][which] + offset, LENGTH)
            removed = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = a.offsets[:-1][a.offsets[:-1] < len(gone)]
            begins[edges] = gone[edges]
            spans = np.concatenate([[0], np.cumsum(begins)])
            limits = (a.offsets - removed[a.offsets]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(a.data[~gone]))])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(np.diff(x)) for x in (a.offsets, removed[a.offsets], spans[a.offsets])), kept],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Remove every byte inside a 50-byte string that a document with a smaller id has as well.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the bytes left; a cut may fall inside a character) for each row.  Strings are judged on the texts as
    given and never run over a text's end.  Null and empty texts have no bytes.  Rows that repeat an id take nothing
    from each other, and a null id counts as larger than every other.  Other columns are left out.
    """
    texts = documents.select(document_key(), F.col("text").cast("string"))
    anchors = find_shared(texts.select("doc", "text").mapInArrow(_anchor_rows, KEY_SCHEMA), earlier=False)
    texts = pack_texts(texts)
    names = (texts.join(keys_by_document(anchors, candidates=True), "doc").select("doc", "text", "keys")
             .mapInArrow(_name_rows, "anchor long, key long, doc long")
             .repartition("anchor").sortWithinPartitions("anchor", "key", "doc")
             .mapInArrow(_compare_names, "doc long, key long, whole boolean"))
    contexts = (texts.join(keys_by_document(names.where("not whole")), "doc").select("doc", "text", "keys")
                .mapInArrow(_context_rows, CONTEXT_SCHEMA))
    sorted_out = (contexts.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_repeated_strings, "doc long, key long, mask long"))
    repeated = (names.where("whole").select("doc", "key", F.lit(-1).cast("long").alias("mask")).unionByName(sorted_out)
            .groupBy("doc").agg(F.collect_list(F.struct("key", "mask")).alias("found"))
                .select("doc", F.col("found.key").alias("keys"), F.col("found.mask").alias("masks")))
    return (texts.join(repeated, "doc", "left").select("doc", "text", "keys", "masks")
            .mapInArrow(_kept_bytes, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(document_id(), "n_bytes", "n_removed", "n_spans", "kept"))


def string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document of a corpus folder, and a digest of what is left."""
    return (remove_repeated_strings(read_table(spark, folder, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
