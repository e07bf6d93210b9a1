"""Prefix trie of conversations: what do conversations share from their first turn on?

A conversation becomes a path of turn digests.  Sorted paths are dealt out by range, so one very common first turn
is spread over many tasks.  Each task packs its paths into double-array tries over dense turn ids and finishes every
node whose subtree it holds completely.  Nodes that neighbouring tries may share lie on the first and last path of a
trie; what their own trie knows of them is packed into tries again, until one trie holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.session import scratch_path

DIGEST = 32  # hexadecimal digits of a turn's digest
STEP = DIGEST + 8  # and of its number of characters
TRIE_STEPS = 200_000
LEAST_PATHS = 8  # a trie leaves two of them unfinished at most, so their number shrinks each time
NO_ID = (1 << 63) - 1
SUMS = ">i8"

NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_from long, node binary, parent binary, path string, sums binary")
# What a trie knows of a node apart from its unfinished children.
CONVS, FIRST, ENDS_FROM, CHILDREN, LEAVES, SAVED = range(6)
NOTHING = (0, NO_ID, NO_ID, 0, 0, 0)


class DoubleArrayTrie:
    """Trie over sorted sequences of dense codes: child ``code`` of a node is ``base[node] + code`` if ``check`` agrees.

    ``nodes`` lists the occupied places, parents first; the root is place 0.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [-1]
        self.nodes = [0]
        self._free = 1  # no place before it is free
        waiting = [(0, 0, len(sequences), 0)]
        for node, low, high, depth in waiting:
            while low < high and len(sequences[low]) == depth:
                low += 1
            starts = [k for k in range(low, high)
                      if k == low or sequences[k][depth] != sequences[k - 1][depth]]
            if not starts:
                continue
            codes = [sequences[k][depth] for k in starts]
            self.base[node] = base = self._place(codes)
            for code, begin, end in zip(codes, starts, [*starts[1:], high]):
                self.check[base + code] = node
                self.nodes.append(base + code)
                waiting.append((base + code, begin, end, depth + 1))

    def _place(self, codes: list[int]) -> int:
        """A base at which all children fall on free places, close to the front unless that takes long to find."""
        check = self.check
        while self._free < len(check) and check[self._free] >= 0:
            self._free += 1
        at = self._free
        for _ in range(20):
            while at < len(check) and check[at] >= 0:
                at += 1
            if all(at + code - codes[0] >= len(check) or check[at + code - codes[0]] < 0 for code in codes):
                break
            at += 1
        else:
            at = len(check)
        more = at + codes[-1] - codes[0] + 1 - len(check)
        check.extend([-1] * more)
        self.base.extend([0] * more)
        return at - codes[0]

    def walk(self, sequence: list[int]) -> Iterator[int]:
        """The nodes on a sequence's way, from the root on."""
        node = 0
        yield node
        for code in sequence:
            child = self.base[node] + code
            if not 0 < child < len(self.check) or self.check[child] != node:
                raise KeyError(sequence)
            node = child
            yield node


def _prefix_keys(path: str) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    digest = hashlib.sha256()
    keys = [digest.digest()[:16]]
    for at in range(0, len(path), STEP):
        digest.update(path[at:at + STEP].encode())
        keys.append(digest.copy().digest()[:16])
    return keys


def trie_rows(paths: list[str], known: list[np.ndarray], named: bool, last: bool) -> list[tuple]:
    """Rows of all finished nodes of one trie, and one row for each path whose nodes are not finished.

    ``known`` has a line of sums for each node on a path, or for its last node alone.  Other tries may hold more of
    the nodes on the outermost paths, unless this is the ``last`` one.  ``named`` nodes carry their key, by which
    child nodes in other tries find them.
    """
    steps = [[path[at:at + STEP] for at in range(0, len(path), STEP)] for path in paths]
    code_of = {step: code for code, step in enumerate(sorted({s for own in steps for s in own}))}
    characters = [int(step[DIGEST:], 16) for step in code_of]
    sequences = [[code_of[s] for s in own] for own in steps]
    trie = DoubleArrayTrie(sequences)
    sums = {node: list(NOTHING) for node in trie.nodes}

    def add(total: list[int], more) -> None:
        for field in (CONVS, CHILDREN, LEAVES, SAVED):
            total[field] += more[field]
        for field in (FIRST, ENDS_FROM):
            total[field] = min(total[field], more[field])

    outermost = [] if last else sorted({0, len(paths) - 1})
    keys, unfinished = {}, {}
    for at, (sequence, lines) in enumerate(zip(sequences, known)):
        way = list(trie.walk(sequence))
        for node, line in zip(way[-len(lines):], lines.tolist()):
            add(sums[node], line)
        if named or at in outermost:
            keys.update(zip(way, _prefix_keys(paths[at])))
        if at in outermost:
            unfinished[at] = way
    open_nodes = {node for way in unfinished.values() for node in way}

    for node in reversed(trie.nodes):
        if node in open_nodes:
            continue
        own = sums[node]
        own[LEAVES] = own[LEAVES] if own[CHILDREN] else 1
        if node:
            parent = trie.check[node]
            own[SAVED] += (own[CONVS] - 1) * characters[node - trie.base[parent]]
            add(sums[parent], (own[CONVS], own[FIRST], NO_ID, 1, own[LEAVES], own[SAVED]))
    depth, rows = {0: 0}, []
    for node in trie.nodes:
        parent = trie.check[node]
        if node:
            depth[node] = depth[parent] + 1
        if node in open_nodes:
            continue
        elsewhere = parent in open_nodes
        own = sums[node]
        rows.append((own[FIRST], depth[node], sums[parent][FIRST] if node and not elsewhere else None, own[CONVS],
                     own[CHILDREN], own[LEAVES], own[SAVED], own[ENDS_FROM], keys[node] if named else None,
                     keys[parent] if elsewhere else None, None, None))
    for at, way in unfinished.items():
        lines = [sums.pop(node, NOTHING) for node in way]  # nodes on both paths are told once
        rows.append((None,) * 10 + (paths[at], np.array(lines, SUMS).tobytes()))
    return rows


def _build(named: bool, last: bool):
    """Pack sorted paths into tries, each of a bounded number of steps unless single paths are longer."""
    def pack(paths: list[str], known: list[np.ndarray]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 8 + [pa.binary()] * 2 + [pa.string(), pa.binary()]
        columns = zip(*trie_rows(paths, known, named, last))
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                          [field.split()[0] for field in NODE_SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, known, steps = [], [], 0
        for batch in batches:
            for path, lines in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                paths.append(path)
                known.append(np.frombuffer(lines, SUMS).reshape(-1, len(NOTHING)))
                steps += len(path) // STEP
                if steps >= TRIE_STEPS and len(paths) >= LEAST_PATHS and not last:
                    yield pack(paths, known)
                    paths, known, steps = [], [], 0
        if paths:
            yield pack(paths, known)

    return run


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _eight_bytes(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: 40 hexadecimal digits for each turn, its digest and its number of characters.

    Turns follow each other by ``turn``, a null first; turns that share a number are ordered by role and text.  A
    null role or text counts as empty.  ``conv_ids`` may name conversations without turns; rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.concat(F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256), F.lit(DIGEST)),
                    F.lpad(F.hex(F.char_length(text)), 8, "0"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.row_number().over(order).alias("at"), step.alias("step")).alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.where("conv_id is not null")
                                  .select(F.col("conv_id").cast("long"), F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    return steps.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("step")), lambda s: s["step"]), "").alias("path"))


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row for each distinct sequence of first turns, the empty one included.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` as :func:`conversation_paths` does; other columns are left out.
    Conversations that begin with a node's turns are its members.  Returns for each node

    - ``conv_id``: its smallest member, and ``depth``: its number of turns; together they name the node
    - ``parent_conv_id``: the smallest member of the node one turn shorter; null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: members, child nodes, and nodes without children in its subtree
    - ``saved_tokens``: characters saved in its subtree if every node's last turn is kept once, not once a member
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, in ascending order with commas between

    Without conversations there are no nodes.  A conversation's digests (40 bytes a turn) are held in one row.
    """
    paths = _written(conversation_paths(turns, conv_ids), "conversation-paths")
    # One line of sums for the path's last node.
    rows = paths.groupBy("path").agg(F.concat(*map(_eight_bytes, (
        F.count("*"), F.min("conv_id"), F.min("conv_id"), F.lit(0), F.lit(0), F.lit(0)))).alias("sums"))
    finished, last, shards = [], False, None
    while not last:
        last = shards == 1
        dealt = rows.repartitionByRange("path") if shards is None else rows.repartitionByRange(shards, "path")
        rows = _written(dealt.sortWithinPartitions("path").mapInArrow(_build(bool(finished), last), NODE_SCHEMA), "trie-nodes")
        finished.append(rows.where("path is null"))
        rows = rows.where("path is not null").select("path", "sums")
        n_paths, n_steps = rows.agg(F.count("*"), F.coalesce(F.sum(F.char_length("path")), F.lit(0)) / STEP).first()
        shards = 1 + int(min(n_paths // LEAST_PATHS, n_steps // TRIE_STEPS))
    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.unionByName(more)
    shared = nodes.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = (nodes.where("parent is null").unionByName(
        nodes.where("parent is not null").join(shared, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")))
    ends = id_list_digests(paths.select(F.col("path").alias("key"), F.col("conv_id").alias("id")))
    return nodes.join(ends, nodes.ends_from == ends.first_id, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ids_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def id_list_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each key's ids in ascending order, joined by commas, with the smallest of them.

    Reads ``key`` and ``id``, without nulls; returns ``first_id`` and ``ids_sha256``.  Ids are sorted and joined in many
    tasks; only the digest itself reads a key's joined ids one after another, a piece at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
            pieces = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[k] for k in starts], batch.schema.field(0).type), pa.array([ids[k] for k in starts], pa.int64()),
                 pa.array([",".join(map(str, piece)) for piece in pieces], pa.string())], ["key", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = state = None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for new_key, first_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if new_key == key:
                    state.update(b",")
                else:
                    if state:
                        done.append((first, state.hexdigest()))
                    key, first, state = new_key, first_id, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                             ["first_id", "ids_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([state.hexdigest()])], ["first_id", "ids_sha256"])

    short = rows.select(F.md5(F.col("key").cast("binary")).alias("key"), "id")
    joined = (short.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
              .mapInArrow(join, "key string, first_id long, ids string"))
    return (joined.repartition("key").sortWithinPartitions("key", "first_id")
            .mapInArrow(digest, "first_id long, ids_sha256 string"))
