"""Exact deduplication against a plain grouping of the texts."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import exact_copies

LAST = 1 << 63


def _squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def _expected(corpus):
    groups = defaultdict(list)
    for doc_id, text in corpus:
        groups[_squeezed(text)].append((-len(text or ""), LAST if doc_id is None else doc_id))
    rows = Counter()
    for text, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for at, (length, doc_id) in enumerate(sorted(members)):
            ids = [None if i == LAST else i for i in (doc_id, best[1])]
            rows[(*ids, len(members), at == 0, digest)] += 1
    return rows


@pytest.fixture(scope="module")
def copies(corpus):
    # Made-up rows: copies that differ in white space, none at all, and characters that only look like blanks.
    return corpus + [(900, "a b  c"), (901, "ab c"), (902, "\ta b\r\nc "), (903, "a\xa0bc"), (904, "a b  c"), (904, "a b  c"),
                     (None, "\n"), (None, None), (905, "d" * 200_000), (906, "d " * 200_000)]


@pytest.mark.parametrize("key_bytes", [exact_copies.KEY_BYTES, 1])  # one byte gives many collisions
def test_copies_match_a_plain_grouping(spark, copies, key_bytes):
    documents = spark.createDataFrame([(i, t, 5) for i, t in copies], "doc_id long, text string, key int").repartition(4)
    found = exact_copies.mark_copies(documents, key_bytes=key_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in found) == _expected(copies)


def test_one_row_of_each_text_stays_with_all_columns(spark, copies):
    documents = spark.createDataFrame([(i, t, 5) for i, t in copies], "doc_id long, text string, Row int").repartition(4)
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns
    texts = Counter(_squeezed(r.text) for r in kept.collect())
    assert texts == Counter({_squeezed(t) for _, t in copies})


def test_no_documents(documents):
    assert exact_copies.mark_copies(documents.where("false")).count() == 0
