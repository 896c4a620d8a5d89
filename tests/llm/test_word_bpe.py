"""Encoding and decoding against the tokenizer library on whole texts."""

import os

import numpy as np
import pytest

from touchline.llm.word_bpe import decode_texts, encode_texts, tokenizer_of, tokenizer_path

# Made up for the test: white space of many kinds, marks, digits and special strings.
TEXTS = [
    None, "", " \n\t ", "The cat  sat.\nThe CAT sat!", "it's we'll 'S don't 12345 a1b2",
    "<|endoftext|> x<|startoftext|>y <|endoftext |>", "É é e\u0301 E\u0301 \u0301a",
    "ΟΔΥΣΣΕΥΣ Σ ΑΣ. İstanbul ß", "a\u00a0b\u2003c\u0085d\x1ce\x0bf\x0cg", "日本語 テキスト 👩‍👩‍👧 \U0001F600",
    "w" * 500, "rare " + "q" * 70 + " " + "q" * 70, "the " * 30_000, "\u200b \ufeff x\ufffd", "\x00 a\x00b",
]


@pytest.mark.parametrize("table_words", [1 << 19, 3, 0])
def test_round_trip_equals_the_library(spark, table_words):
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS * 2)] + [(None, "no id", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int, word string")
    got = {r.doc_id: r for r in
           decode_texts(encode_texts(docs.repartition(3), table_words=table_words)).collect()}
    with open(tokenizer_path(), encoding="utf-8") as file:
        library = tokenizer_of(file.read())
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids, text
        assert got[doc_id].text == library.decode(ids, skip_special_tokens=False)


def test_empty_table_and_other_decoders(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert decode_texts(encode_texts(docs)).collect() == []
    with pytest.raises(ValueError):
        decode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
