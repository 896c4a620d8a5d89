"""Token counts against the libraries, and reuse of the cache, on made-up texts."""

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchline.llm import token_counts as C

TEXTS = [None, "", "  a  b\n\n c \t", "it's WE'LL 12345 x'S", "<|endoftext|>a<|endoftext|> b",
         "é́ 日本語 👩‍👩‍👧    x", "\x00\x85\x1c a", "ab" * 5000, "la la " * 20_000, " " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    else:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(library.encode(t))
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS * 2)] + [(None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, content string")
    got = C.count_tokens(docs.repartition(3), os.path.join(scratch, "cache"), path).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        ((i, len((t or "").encode()), count(t or "")) for i, t, *_ in rows), key=repr)


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_white_space(spark, scratch, blank):
    text = "a b" + blank * 1_500_000 + "c <|endoftext|>"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(1, text), (2, "a b")], "doc_id bigint, text string")
    got = C.count_tokens(docs, os.path.join(scratch, "cache"), path).collect()
    assert sorted(map(tuple, got)) == [(1, len(text), want), (2, 3, 2)]


def test_only_missing_texts_are_encoded(spark, scratch):
    cache = os.path.join(scratch, "cache")
    schema = "doc_id bigint, text string"
    C.count_tokens(spark.createDataFrame([(1, "one two"), (2, "one two"), (3, "x")], schema), cache)
    stored = spark.read.parquet(cache)
    assert stored.count() == 2
    # a count changed by hand shows that the second run reads it instead of encoding again
    stored.selectExpr("content", "n_tokens + 100 as n_tokens", "tokenizer").write.partitionBy(
        "tokenizer").parquet(cache + "2")
    again = spark.createDataFrame([(1, "one two"), (4, "new text here")], schema)
    assert {r.doc_id: r.n_tokens for r in C.count_tokens(again, cache + "2").collect()} == {
        1: 102, 4: 3}
    assert spark.read.parquet(cache + "2").count() == 3


def test_stored_texts_are_not_moved(spark, scratch, monkeypatch):
    cache, asked = os.path.join(scratch, "cache"), []
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(200)], "doc_id bigint, text string")
    likely_rows = C.likely_rows
    monkeypatch.setattr(C, "likely_rows", lambda *a: asked.append(likely_rows(*a)) or asked[-1])
    first, second = (sorted(map(tuple, C.count_tokens(docs, cache).collect())) for _ in range(2))
    assert first == second and [rows.count() for rows in asked] == [200, 0]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert C.count_tokens(docs, os.path.join(scratch, "cache")).collect() == []
