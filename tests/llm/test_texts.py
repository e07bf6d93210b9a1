"""Text operators against brute force, the tokenizer library and made-up pages."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import benchmark_overlap, license_notices, line_quality, merge_codec, page_text, token_boundaries, \
    token_store
from riskloom.llm.support import tokenizer_file

ODD = ["", " ", "  a b\n\n c \n", "don't 'LL", "x<|endoftext|>y", "a\x1cb \x85 c\xa0d", "漢字　かな", "a" * 2000, "é́ ß \U0001f642"]


def test_codec_matches_the_library(spark, documents, corpus):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    codec = merge_codec.load_codec(path)
    for text in ODD:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids).decode() == text
    found = merge_codec.encode_and_decode(documents, path).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((i, t or "") for i, t in corpus)


def test_token_store_round_trip(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(k * 2, text) for k, text in enumerate(ODD)] + [(3, None)]
    store = str(tmp_path / "store")
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, store)
    found = {r.doc_id: r for r in token_store.store_digests(token_store.read_token_store(spark, store)).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.read_token_store(spark, store, [3]).count() == 1


def test_words_are_encoded_once():
    path = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_store.PieceEncoder(path)
    rng = random.Random(3)
    # Made-up texts of parts that cut, join or change each other.
    parts = ["'s", "'", "DON'T", "ll", "Re", "!!", ".", "12", "É", "E\u0301", "\u0331", "H", "ß", "×", "µ", "İ", "漢", "\x01", "\x7f",
             "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", " ", "\n", "\t ", "\xa0"]
    texts = [None, *ODD, *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000))]
    ids, limits = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(limits, limits[1:])] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoder = token_store.PieceEncoder(path)
    encoder.encode(pa.array(["Lantern lantern, LANTERN!", "(lantern) 'Lantern"]))
    assert sorted(encoder.words.known) == ["!", "'", "(", ")", ",", "lantern"]
    for texts in (["(LANTERN)"], [None], []):  # no new words
        ids, limits = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == library.encode("".join(t or "" for t in texts), add_special_tokens=False).ids


def test_boundaries_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 9, 9, 9, 9, 0, 4], "b": [], "c": [0], "d": [3, 3]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + (b"\1" if name == "d" else b""))
    listed = spark.createDataFrame([(str(tmp_path / n), os.path.getsize(tmp_path / n)) for n in files], "path string, length long")
    found = token_boundaries.document_lengths(listed, end_id=0, block_bytes=6).collect()
    assert sorted((r.path[-1], r.position, r.start, r.n_tokens, r.ended) for r in found) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("a", 3, 12, 1, False),
        ("c", 0, 0, 0, True), ("d", 0, 0, 2, False)]


def test_benchmark_overlap_matches_brute_force(spark, documents, corpus):
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long_text = max((t or "" for _, t in corpus), key=len)
    items = [(1, " ".join(long_text.split()[:30])), (2, " ".join(long_text.split()[5:12])), (3, "WORD"), (4, None), (5, ""),
             (6, " ".join(long_text.split()[:30])), (10, "not in there at all")]
    windows = {}
    for item, text in items:
        words = plain(text)
        width = min(10, len(words))
        for at in range(len(words) - width + 1) if width else ():
            windows.setdefault(tuple(words[at:at + width]), set()).add(str(item))
    expected = Counter()
    for doc_id, text in corpus:
        words, hit, found = plain(text), set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(words) - width + 1):
                if own := windows.get(tuple(words[at:at + width])):
                    hit.update(range(at, at + width))
                    found |= own
        expected[doc_id, len(words), len(hit), ",".join(sorted(found))] += 1
    result = benchmark_overlap.find_overlaps(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids)) for r in result.collect()) == expected


def test_misspelt_notices():
    words, found = license_notices.scan_text(b"Under the MIT-Licence; see GNU General Public License, CC BY 4.0")
    assert words == 13
    assert [(m.label, m.first_word, m.edits) for m in found] == [("mit", 2, 1), ("gpl", 5, 0), ("cc-by", 9, 0)]
    assert license_notices.scan_text(b"submit license") == (2, [])
    assert license_notices.scan_text(b"") == (0, [])


@pytest.mark.parametrize("text, labels", [
    ("released under it license terms", set()), ("kit license", set()), ("SPDX-License-Identifier: MIT", {"mit"}),
    ("Apache-2.0", {"apache"}), ("Apache-2.1", set()), ("CC0 1.0 Universal", {"cc0"}), ("GNU Genral Public License", {"gpl"}),
])
def test_names_and_identifiers_of_licences(text, labels):
    assert {m.label for m in license_notices.scan_text(text.encode())[1]} == labels


def test_exact_notices_match_brute_force(documents, corpus, spark):
    rng = np.random.default_rng(6)
    parts = ["mit license", "MIT  License!", "cc by", "apache license", "gnu general public license", "mit", "license", "x", "É", "gnu"]
    rows = [(k, " ".join(rng.choice(parts, rng.integers(0, 12)))) for k in range(200)] + corpus
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((at, label) for label, phrase in license_notices.NAMES for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        expected[doc_id, len(words), tuple(places)] += 1
    found = license_notices.find_notices(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, notices int")).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted((m.first_word, m.label) for m in r.notices if m.named and not m.edits)))
                   for r in found) == expected


def test_line_counts_match_brute_force(documents, corpus):
    expected = Counter()
    for doc_id, text in corpus:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often, inside = Counter(windows), set()
        for at, window in enumerate(windows):
            inside.update(range(at, at + 5) if often[window] > 1 else ())
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(inside), failed, not failed] += 1
    found = line_quality.judge_documents(documents, None).drop("content_share").collect()
    assert Counter(map(tuple, found)) == expected


def test_labeller_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents = line_quality.read_table(spark, folder, "documents")
    labels = line_quality.read_table(spark, folder, "labels")
    model = line_quality.fit_labeller(line_quality.labelled_lines(documents, labels.where("doc_id % 2 = 0")))
    held_out = line_quality.judge_documents(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    sound = held_out[~held_out.base_failed]
    assert sound[sound.quality == 1].kept.mean() > 0.98
    assert held_out[held_out.quality == 0].kept.mean() < 0.2


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain &amp; text", "plain & text"), ("<p>a<script>if(a<b)</script>b", "ab"), ("<!-- <p>x", ""),
    ("<p>If <math><semantics><mrow><mi>x</mi><mo>&gt;</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>"
     "x \\gt 2</annotation></semantics></math>, stop.</p>", "If x>2, stop."),
    ("<nav><a href='/'>Home</a></nav><div id=post><h2>T</h2><p>one,\n two<p>three &lt;b&gt;</div>"
     "<div class='comments'><p>c, c, c, c</div><footer>f</footer>", "T\none, two\nthree <b>"),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


# Made-up pages; the words stand for an article and what is around it.
STORY = "<h1>Title</h1><p>First, with a comma.</p><p>Second, with another one.</p>"
STORY_TEXT = "Title\nFirst, with a comma.\nSecond, with another one."


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><main>{STORY}</main><div class='sidebar'><p>Aside</p></div></div>",
    f"<div class='layout has-sidebar'><div id=post>{STORY}</div><div class='sidebar'><p>Aside</p></div></div>",
    f"<body><form id=aspnetForm action='/'><input name=state><div id=post>{STORY}</div></form></body>",
    f"<div class='sidebar'><article>{STORY}</article></div>",
    f"<div class='post comments-open'>{STORY}</div><div id=comments>{'<p>Nice, very nice, thanks.</p>' * 9}</div>",
    f"<article><header class='entry-header'>{STORY.replace('</h1>', '</h1></header>')}<p class='ad'>Buy</p></article>",
    f"<body><header><h1>Site</h1></header><div id=post><header>{STORY.replace('</h1>', '</h1></header>')}</div></body>",
    f"<main>{STORY}</main><div class='related'><article><p>Other, short</p></article></div>",
    "".join(f"<div class='page-widget'>{part}</div>" for part in STORY.replace("><", ">\n<").split("\n")),
])
def test_names_around_the_article_do_not_remove_it(page):
    assert page_text.main_text(page) == STORY_TEXT


@pytest.mark.parametrize("part, text", [
    ("<h2 id='social-security'>Social security</h2>", "Social security"), ("<h2 id='share-prices'>Share prices</h2>", "Share prices"),
    ("<section id='related-work'><h2>Related work</h2><p>Others did this before.</p></section>", "Related work\nOthers did this before."),
    ("<section class='notice-period'><p>The notice period is a month.</p></section>", "The notice period is a month."),
    ("<ol class='commentlist'><li>Nice, I liked that very much.</li></ol>", ""), ("<div class='navlinks'>Next page</div>", ""),
    ("<div class='social-links'>Share this with all your friends.</div>", ""), ("<div class='related-reading'>More: <a href=a>One. Two, three.</a></div>", ""),
])
def test_names_inside_the_article(part, text):
    page = f"<article>{STORY}{part}<p>End, at last.</p></article>"
    assert page_text.main_text(page) == "\n".join(filter(None, (STORY_TEXT, text, "End, at last.")))


def test_pages_of_furniture_alone_are_empty():
    assert page_text.main_text("<nav>Home</nav><div class='ad'>Buy</div><div id=comments><p>Nice, thanks.</p></div>") == ""


@pytest.mark.parametrize("page, text", [
    ("<div id=post><div>{long}</div><div><p>Short last paragraph.</p></div></div>", "{long}\nShort last paragraph."),
    ("<div><div><h1>Title</h1></div><div><div>{long}</div></div></div><div><p>End.</p></div>", "Title\n{long}\nEnd."),
    ("<div>{long}</div><div><h4>More</h4><ul><li><a href=a>Another page</a><li><a href=b>A third</a></ul></div>", "{long}"),
    ("<div>{long}</div><div><p>End.</p><ul><li><a href=a>Another page</a></ul></div>", "{long}\nEnd."),
    ("<div>{long}<ul><li><a href=a>A source</a></ul></div><p>End.</p>", "{long}\nA source\nEnd."),
    ("<a href=a>Home</a> | <a href=b>News</a><div>{long}</div>", "{long}"),
    ("<main><div><h1>Title</h1></div><article>{long}</article><p>End.</p></main>", "Title\n{long}\nEnd."),
])
def test_short_parts_of_the_article_stay(page, text):
    paragraphs = ["A long paragraph, with commas, and more. " * 9] * 5
    found = page_text.main_text(page.format(long="".join(f"<p>{p}</p>" for p in paragraphs)))
    assert found == text.format(long="\n".join(p.strip() for p in paragraphs))
