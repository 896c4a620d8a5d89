"""Repeated passages against a comparison of all pairs of positions, on made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from touchline.llm.repetition import measure, repetition

BLANK = " \t\n\v\f\r"


def plain(text, least):
    words = text.split()
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    spans = lambda least, size: len({p for i in range(n) if longest[i] >= least
                                     for p in range(i, i + (size or longest[i]))})
    return spans(3, 3), spans(least, 0), max((x for x in longest if x >= least), default=0)


def test_repeats_equal_all_pairs():
    rng = np.random.default_rng(0)
    texts = [b" ".join(rng.choice([b"a", b"b", b"cc"], size=rng.integers(0, 40)).tolist())
             for _ in range(200)] + [b"", b"x", b"a " * 60]
    found = measure(texts, 5)
    for i, text in enumerate(texts):
        assert plain(text, 5) == (found["n_repeat_words"][i], found["covered_words"][i],
                                  found["longest_repeat"][i])


def test_rules(spark):
    unique = lambda n, tag: " ".join(f"{tag}{i}" for i in range(n))
    passage = unique(60, "p")
    texts = {
        "clean": unique(80, "w"), "short": unique(49, "w"), "null": None, "empty": "",
        "same word": "spam " * 200, "a line said twice": f"{unique(12, 'l')}\n{unique(60, 'w')}\n{unique(12, 'l')}",
        "a third in copies": f"{passage} {unique(200, 'w')} {passage}",
        "a sentence said ten times": " ".join(
            f"{unique(15, 's')} {unique(20, f'w{i}x')}" for i in range(10)),
        "one long copy": f"{unique(101, 'q')} {unique(900, 'w')} {unique(101, 'q')}",
        "very long": unique(200_000, "w"),
    }
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "name string, text string, kept string")
    got = {r.name: r.r for r in docs.select("name", repetition(F.col("text")).alias("r")).collect()}
    assert {k for k, r in got.items() if r.kept} == {"clean", "a line said twice", "very long"}
    assert {k for k, r in got.items() if r.base_failed} == {"short", "null", "empty", "same word"}
    assert docs.where("false").select(repetition(F.col("text"))).collect() == []


def test_counts():
    texts = ["#a $é\n\n b \nb\n b \n b ", "x y\x85", "", "\n\n"]
    got = measure([t.encode() for t in texts])
    for i, t in enumerate(texts):
        lines = [x for x in t.split("\n") if x.strip(BLANK)]
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert got["n_symbols"][i] == sum(c in "#*$%&|<>" for c in t)
        assert got["word_chars"][i] == sum(c not in BLANK for c in t)


def test_one_word_repeated_a_million_times():
    got = measure([b"x y z", b"word " * 1_000_000, b"word word"])
    assert got["n_repeat_words"].tolist() == [0, 1_000_000, 0]
    assert got["longest_repeat"].tolist() == [0, 999_999, 0]
