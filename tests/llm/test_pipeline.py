"""The corpus pipeline on a made-up corpus, and text operators on tables without rows."""

import random

import pytest

import corpus_pipeline
from riskloom.llm import benchmark_overlap, license_notices, line_quality, merge_codec, page_text
from riskloom.llm.support import tokenizer_file


def _prose(rng, n):
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(300)]
    return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    texts = {k: _prose(rng, 12) for k in range(40)}
    leaked = _prose(rng, 3)
    texts[40] = texts[3]                              # a copy
    texts[41] = _prose(rng, 8) + " " + leaked         # holds a benchmark item
    texts[42] = "too short"
    texts[43] = _prose(rng, 8) + " " + texts[5][:400]  # shares a passage
    rows = [(k, t, "en", "web", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k != 42), 0) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(texts) - {40, 41, 42}
    whole = merge_codec.load_codec(tokenizer_file("byte_bpe_50k.json"))
    assert found[7].n_tokens == len(whole.encode(texts[7])) // 4
    assert found[43].n_tokens < len(whole.encode(texts[43])) // 4 - 50


@pytest.mark.parametrize("operator", [
    license_notices.find_notices, lambda d: line_quality.judge_documents(d, None),
    lambda d: merge_codec.encode_and_decode(d, tokenizer_file("byte_bpe_50k.json")),
    lambda d: benchmark_overlap.find_overlaps(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d: page_text.extract_main_text(d.selectExpr("doc_id AS page_id", "text AS url", "text AS html"))])
def test_tables_without_rows(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
