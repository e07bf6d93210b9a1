"""Token alignment against the two tokenizer libraries and plain loops."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import tokenizer_alignment
from riskloom.llm.support import tokenizer_file

ODD = ["", None, " ", "  a b\n\n c \n", "a\n  b", "don't 'LL", "x<|endoftext|>y <s> </s>", "a\x1cb \x85 c\xa0d", "漢字　かな", "a" * 3000, "xyz" * 700,
       "é́ ß \U0001f642", "a▁b c", "-" * 999 + " " + "=-" * 500, "\x00", "tab\there  and  there   ", "<0x41>"]


def expected_rows(rows):
    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}

    def bytes_b(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    per_row, holders = [], Counter()
    for doc_id, text in rows:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        parts_a = [bytes(byte_of[c] for c in token) for token in a.tokens]
        ids_b = b_model.encode(text or "")
        parts_b = [bytes_b(i) for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            per_row.append((doc_id, 0, 0, [], Counter()))
            continue
        ends_a, ends_b = np.cumsum([len(p) for p in parts_a]).tolist(), np.cumsum([len(p) for p in parts_b]).tolist()
        groups, links, at_a, at_b = [], Counter(), 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append((a.ids[at_a:to_a], ids_b[at_b:to_b]))
            links.update((x, y) for x in groups[-1][0] for y in groups[-1][1])
            at_a, at_b = to_a, to_b
        per_row.append((doc_id, len(ends_a), len(ends_b), groups, links))
        holders.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    out = Counter()
    for doc_id, n_a, n_b, groups, links in per_row:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out[doc_id, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if holders[p] == highest[p[0]]),
            sum(n * holders[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if written else ""] += 1
    return out


def test_alignment_matches_plain_loops(spark, corpus, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "CHUNK_CHARACTERS", 3000)
    rows = corpus + list(enumerate(ODD, 1000))
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string").repartition(3)
    found = tokenizer_alignment.align_tokenizers(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert Counter(map(tuple, found.collect())) == expected_rows(rows)


def test_cuts_are_all_shared_ends():
    rng = np.random.default_rng(4)
    for share in (0.01, 0.3, 0.9):
        ends_a, ends_b = (np.sort(rng.choice(5000, int(5000 * share), replace=False)) for _ in range(2))
        ends_a, ends_b = np.append(ends_a, 5000), np.append(ends_b, 5000)
        cuts = tokenizer_alignment.shared_cuts(ends_a, ends_b, np.array([0, len(ends_a)]))
        assert ends_a[cuts].tolist() == np.intersect1d(ends_a, ends_b).tolist()


def test_no_documents(documents):
    found = tokenizer_alignment.align_tokenizers(documents.where("false"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert found.count() == 0
