"""SimHash near-duplicate groups, found with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles.  Only distinct fingerprints are compared.  Two of
them that differ in at most four bits agree in one of five blocks of bits, in two of six, in three of seven and
so on, so fingerprints meet in cells of equal blocks.  The more fingerprints there are, the more blocks must
agree, so that cells stay small: 5 cells for each of up to 7 million fingerprints, 15 for each of up to 2 billion.
A cell that still has many fingerprints is cut into shards by their Hamming distance to a fixed vantage point: by the triangle inequality, close fingerprints lie in the same ring or in rings at most four apart,
so each fingerprint is also sent as a query to the shards that its own search radius overlaps.  Each shard
is searched exactly with a vantage-point tree, whose branches the same inequality prunes.

A shard reports links that connect what it found, not every pair.  Groups of thousands of close texts thus
give thousands of links, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.support import numbered_rows, read_table
from riskloom.session import scratch_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SHARD_SIZE = 4096
LEAF_SIZE = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; a bit is set if over half the shingles' hashes have it.

    Words stand between blanks, tabs and line ends; A-Z count as a-z.  A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    if len(gaps) < shingle_words:
        return xxhash.xxh64_intdigest(words, HASH_SEED)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(words)][shingle_words - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for bit in range(8):
        # Bit 8 k + bit of every hash is added up in byte k; 255 of them fit.
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255)).astype("<u8")
        counts[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def add_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of each row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


class VantagePointTree:
    """Exact search among 64-bit fingerprints by Hamming distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) > LEAF_SIZE:
            vantage = self.points[members[len(members) // 2]]
            distances = np.bitwise_count(self.points[members] ^ vantage)
            radius = int(np.median(distances))
            inside = distances <= radius
            if inside.all():
                radius -= 1
                inside = distances <= radius
            if inside.any() and not inside.all():
                return vantage, radius, self._build(members[inside]), self._build(members[~inside])
        return members

    def search(self, queries: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (in ``queries``, in the tree) at most ``bits`` apart, in pieces."""
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            node, asked = waiting.pop()
            if not len(asked):
                continue
            if isinstance(node, tuple):
                vantage, radius, inside, outside = node
                distances = np.bitwise_count(queries[asked] ^ vantage).astype(np.int64)
                waiting.append((inside, asked[distances - bits <= radius]))
                waiting.append((outside, asked[distances + bits > radius]))
                continue
            for at in range(0, len(asked), 1024):
                part = asked[at:at + 1024]
                near = np.bitwise_count(queries[part, None] ^ self.points[node]) <= bits
                row, column = np.nonzero(near)
                yield part[row], node[column]


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the smallest of their group."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := labels[labels], labels):
            labels[:] = further


class Shard:
    """The fingerprints at home in one shard, and the links found for them."""

    def __init__(self, prints: np.ndarray, nodes: np.ndarray, bits: int):
        self.tree, self.nodes, self.bits = VantagePointTree(prints), nodes, bits
        self.labels = np.arange(len(nodes))
        for asked, found in self.tree.search(prints, bits):
            _join(self.labels, asked, found)

    def query(self, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links from other fingerprints into this shard, one for each that has any."""
        size = len(self.nodes)
        labels = np.concatenate([self.labels, size + np.arange(len(nodes))])
        first = np.full(len(nodes), -1)
        for asked, found in self.tree.search(prints, self.bits):
            _join(labels, size + asked, found)
            first[asked] = found
        self.labels = labels[:size]
        linked = first >= 0
        return nodes[linked], self.nodes[first[linked]]

    def own_links(self) -> tuple[np.ndarray, np.ndarray]:
        linked = self.labels != np.arange(len(self.labels))
        return self.nodes[linked], self.nodes[self.labels[linked]]


def block_masks(count: int, bits: int, shard_size: int) -> list[int]:
    """Masks of which one at least hides all differences of two fingerprints at most ``bits`` apart.

    Each keeps so many bits that ``count`` evenly spread fingerprints make cells of a quarter shard at most.
    """
    agreeing = 1
    while count > max(1, shard_size // 4) << 64 * agreeing // (bits + agreeing) and agreeing + bits < 64:
        agreeing += 1
    cuts = [round(i * 64 / (bits + agreeing)) for i in range(bits + agreeing + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def shard_rows(prints: DataFrame, bits: int, shard_size: int) -> DataFrame:
    """Send ``fingerprint`` and ``node`` to shards: ``shard``, ``home``, ``fingerprint``, ``node``."""
    masks = np.array(block_masks(prints.count(), bits, shard_size), np.uint64).view(np.int64).tolist()
    blocks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks])
    cells = (prints.select("fingerprint", "node", F.posexplode(blocks).alias("block", "value"))
             .select("fingerprint", "node", F.xxhash64("block", "value").alias("cell")))
    large = (cells.groupBy("cell").count().where(F.col("count") > shard_size)
             .select("cell", F.ceil(F.col("count") / shard_size).cast("int").alias("slices")))
    placed = cells.join(large, "cell", "left")
    whole = placed.where("slices is null").select(F.col("cell").alias("shard"), F.lit(True).alias("home"),
                                                  "fingerprint", "node")
    # A ring holds the fingerprints at one distance from the vantage point 0, in slices of bounded size.
    ring = F.bit_count("fingerprint")
    own = F.pmod(F.xxhash64("fingerprint"), "slices").cast("int")
    places = F.flatten(F.transform(F.sequence(ring, ring + bits), lambda r: F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1),
        lambda s: F.struct(r.alias("ring"), s.alias("slice"), ((r == ring) & (s == own)).alias("home")))))
    split = (placed.where("slices is not null")
             .select("cell", "fingerprint", "node", F.explode(places).alias("p"))
             .select(F.xxhash64("cell", "p.ring", "p.slice").alias("shard"), "p.home", "fingerprint", "node"))
    return whole.unionByName(split)


def near_links(prints: DataFrame, bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` whose ``fingerprint`` differ in at most ``bits`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard, waiting = None, None, []

        def links(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def settle():
            # All fingerprints at home have come; build the tree.
            nonlocal shard, waiting
            if waiting:
                prints, nodes = (np.concatenate(x) for x in zip(*waiting))
                shard, waiting = Shard(prints, nodes, bits), []

        for batch in batches:
            keys, homes = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            prints, nodes = batch.column(2).to_numpy().view(np.uint64), batch.column(3).to_numpy()
            turns = np.flatnonzero((keys[1:] != keys[:-1]) | (homes[1:] != homes[:-1])) + 1
            for low, high in zip([0, *turns.tolist()], [*turns.tolist(), len(keys)]):
                if low == high:
                    continue
                if keys[low] != current:
                    settle()
                    if shard:
                        yield links(*shard.own_links())
                    current, shard = keys[low], None
                if homes[low]:
                    waiting.append((prints[low:high], nodes[low:high]))
                else:
                    settle()
                    if shard:
                        yield links(*shard.query(prints[low:high], nodes[low:high]))
        settle()
        if shard:
            yield links(*shard.own_links())

    return (shard_rows(prints, bits, shard_size).repartition("shard")
            .sortWithinPartitions("shard", F.desc("home")).mapInArrow(run, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                          shard_size: int = SHARD_SIZE) -> DataFrame:
    """Group the rows of ``documents`` (``doc_id``, ``text``; others are left out).

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the row's group.  Null and
    empty texts share fingerprint 0.  Repeated rows are all returned, in one group.  Rows with a null id are
    returned too; they link nothing unless another row has their fingerprint.
    """
    path = scratch_path(documents.sparkSession, "fingerprints")
    add_fingerprints(documents, shingle_words).write.parquet(path)
    prints = documents.sparkSession.read.parquet(path)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes.where("node is not null"), bits, shard_size))
    return (prints.join(nodes.join(groups, "node", "left"), "fingerprint")
            .select("doc_id", "fingerprint", F.coalesce("component", "node").alias("component_id")))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with all its columns.

    Rows are judged by their texts alone, also those that repeat an id or have none.  A null id counts as larger
    than every other.
    """
    rows, number = numbered_rows(documents)
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words, bits)
    ids = rows.select(F.col(number).alias("row"), F.col("doc_id").cast("long").alias("id"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
            .select(F.col("first.row").alias(number)))
    return rows.join(kept, number, "left_semi").drop(number)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document of a corpus folder."""
    return (near_duplicate_groups(read_table(spark, folder, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))
