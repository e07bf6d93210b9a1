"""Deduplication operators against brute force."""

from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import benchmark_overlap, near_duplicates, repeated_passages, suffix_repeats

LAST = 1 << 63


def _order(doc_id):
    return LAST if doc_id is None else doc_id


def _first_holders(corpus, pieces):
    holders = {}
    for doc_id, text in corpus:
        for piece in pieces(text):
            holders[piece] = min(holders.get(piece, LAST + 1), _order(doc_id))
    return holders


def _covered(items, width, holders, key, doc_id):
    gone = [False] * len(items)
    for at in range(len(items) - width + 1):
        if holders[key(items[at:at + width])] < _order(doc_id):
            gone[at:at + width] = [True] * width
    return gone


def test_passages_match_brute_force(documents, corpus):
    words = lambda text: (text or "").encode().split()
    holders = _first_holders(corpus, lambda t: {tuple(words(t)[k:k + 13]) for k in range(len(words(t)) - 12)})
    expected = Counter()
    for doc_id, text in corpus:
        own = words(text)
        gone = _covered(own, 13, holders, tuple, doc_id)
        kept = b" ".join(w for w, g in zip(own, gone) if not g).decode()
        expected[doc_id, len(own), sum(gone), kept] += 1
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert Counter(map(tuple, found)) == expected
    assert any(r.n_removed for r in found)


def test_cleaned_documents_keep_columns_and_untouched_texts(documents, corpus):
    cleaned = repeated_passages.clean_documents(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == len(corpus)
    assert cleaned.where("doc_id = 0").first().text == dict(corpus)[0]


def test_strings_match_brute_force(documents, corpus):
    text_bytes = lambda text: (text or "").encode()
    holders = _first_holders(corpus, lambda t: {text_bytes(t)[k:k + 50] for k in range(len(text_bytes(t)) - 49)})
    expected = Counter()
    for doc_id, text in corpus:
        own = text_bytes(text)
        gone = _covered(own, 50, holders, bytes, doc_id)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc_id, len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g)] += 1
    found = suffix_repeats.remove_repeated_strings(documents).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_blind_trie_sorts():
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 99, 12).astype(np.uint8)) for _ in range(200)]
    assert [texts[k] for k in suffix_repeats.blind_trie_order(texts)] == sorted(texts)


def test_fingerprint_by_definition():
    for text in ("one Two three four five six", "two words", "", " \t"):
        words = text.lower().encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
        assert near_duplicates.fingerprint(text.encode()) == expected


def test_shard_rows_stay_level_as_fingerprints_double(spark):
    shares = []
    for count in (1 << 14, 1 << 15, 1 << 16, 1 << 17):
        prints = spark.range(count).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
        shares.append(near_duplicates.shard_rows(prints, 4, 4).count() / count)
    assert max(shares) < 1.1 * min(shares) and max(shares) < 17


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres[:8]:
        for _ in range(60):  # dense groups that need several shards
            bits = rng.choice(64, rng.integers(1, 7), replace=False)
            prints.add(int(centre ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))))
    values = np.array(sorted(prints), np.uint64)
    parent = list(range(len(values)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values[:a] ^ values[a]) <= 4):
            low, high = sorted((root(a), root(int(b))))
            parent[high] = low
    rows = spark.createDataFrame([(int(v), k) for k, v in enumerate(values.view(np.int64))], "fingerprint long, node long")
    masks = near_duplicates.block_masks
    for shard_size, corpus_size, cells in ((4096, 0, 5), (20, 0, 5), (4096, 10**8, 15), (20, 10**8, 35)):
        # Cells as for a corpus of this many fingerprints.
        monkeypatch.setattr(near_duplicates, "block_masks", lambda count, *rest: masks(max(count, corpus_size), *rest))
        assert len(near_duplicates.block_masks(1, 4, shard_size)) == cells
        links = near_duplicates.near_links(rows, shard_size=shard_size)
        groups = dict(map(tuple, near_duplicates.connected_components(links).collect()))
        assert [groups.get(k, k) for k in range(len(values))] == [root(k) for k in range(len(values))]


def test_one_document_of_each_group_stays(documents, corpus):
    groups = near_duplicates.near_duplicate_groups(documents)
    assert groups.count() == len(corpus)
    by_id = {r.doc_id: r.component_id for r in groups.collect()}
    assert by_id[11] == by_id[13] == 0 and by_id[1] == by_id[2] == by_id[4] == 1
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each_group(documents).collect()]
    assert None not in kept and sorted(kept) == sorted(set(by_id.values()))  # the row without an id is a copy


def test_rows_are_kept_by_text_when_ids_repeat_or_are_missing(spark):
    texts = [" ".join(f"{w}{k}" for k in range(30)) for w in ("one", "two", "three", "four")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (2, texts[3])]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Row string").repartition(3)
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, texts[0]), (1, texts[1]), (None, texts[2]), (2, texts[3])])
    benchmark = spark.createDataFrame([(1, texts[1]), (2, texts[2])], "item_id long, text string")
    clean = benchmark_overlap.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter([(1, texts[0]), (None, texts[0]), (2, texts[3])])


def test_empty_tables(documents):
    none = documents.where("false")
    for operator in (near_duplicates.near_duplicate_groups, repeated_passages.remove_repeated_passages,
                     suffix_repeats.remove_repeated_strings):
        assert operator(none).count() == 0
