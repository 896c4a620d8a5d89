"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from touchline.llm import near_duplicates as N
from touchline.llm.superminhash import SLOTS, shingle_sets, signatures

SCHEMA = "doc_id bigint, text string, bands string, bucket int, id int"


def plain(rows):
    sets = []
    for doc_id, text, *_ in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in low.encode().split()]
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets.append(grams or ({tuple(words)} if words else set()))
    groups = N.UnionFind()
    for i, a in enumerate(sets):
        for k in range(i):
            both = len(a & sets[k])
            if both and 100 * both >= 75 * len(a | sets[k]):
                groups.join(rows[i][0], rows[k][0])
    return {(r[0], len(s), groups.find(r[0]), groups.find(r[0]) == r[0])
            for r, s in zip(rows, sets, strict=True)}


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


def made_up_rows():
    rng = random.Random(11)
    rows, word = [], lambda: "".join(rng.choice("etaoins") for _ in range(rng.randrange(2, 8)))
    for base in range(12):
        words = [word() for _ in range(rng.randrange(30, 200))]
        for _ in range(8):
            words = edited(rng, words, 0.02)  # a chain: the first and last may differ a lot
            rows.append(" ".join(words))
    hub = [word() for _ in range(120)]
    rows += [" ".join(edited(rng, hub, rng.choice((0.01, 0.03, 0.06)))) for _ in range(120)]
    rows += [rows[3], rows[3].upper(), "two words", "Two  words", "two word", "", None, " \n", "x",
             "same " * 50, "same " * 30_000, "a b c d e", "a b c d e f"]
    rng.shuffle(rows)
    return [(i, t, "x", 1, 2) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block", [N.BLOCK_SHINGLES, 3_000])
def test_equals_all_pairs(spark, monkeypatch, block):
    """Also with blocks so small that a bucket needs several."""
    monkeypatch.setattr(N, "BLOCK_SHINGLES", block)
    rows = made_up_rows()
    got = N.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain(rows)


def test_rows_without_or_with_repeated_ids(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (4, text), (2, text), (None, None)]
    got = N.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, 3, None, True), (4, 3, 2, False), (4, 3, 2, False), (2, 3, 2, True),
         (None, 0, None, True)], key=repr)


@pytest.mark.parametrize("block", [N.BLOCK_SHINGLES, 3_000])
def test_one_id_with_different_texts(spark, monkeypatch, block):
    """Documents of two or three texts, among them some without words, in mixed buckets."""
    monkeypatch.setattr(N, "BLOCK_SHINGLES", block)
    rows = [(i if i % 3 else i // 2, *row) for i, *row in made_up_rows()]
    got = N.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain(rows)


def test_a_text_without_words_follows_its_document(spark):
    text = "one two three four five six seven"
    rows = [(4, ""), (4, text), (2, text), (5, None)]
    got = N.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (2, 3, 2, True), (4, 0, 2, False), (4, 3, 2, False), (5, 0, 5, True)]


def test_empty_table(spark):
    assert N.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_estimate_similarity_better_than_chance_alone():
    rng = np.random.default_rng(2)
    errors = []
    for _ in range(300):
        e = rng.integers(0, 2**63, 230).astype(np.uint64)
        a, b = signatures([np.unique(e[:200]), np.unique(e[30:])])
        errors.append((a == b).mean() - 170 / 230)
    independent = np.sqrt(170 * 60) / 230 / np.sqrt(SLOTS)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.92 * independent


def test_shingles_of_short_and_empty_texts():
    assert [len(s) for s in shingle_sets([b"", b" \n", b"a", b"a b c d", b"a b c d e", b"a " * 9])
            ] == [0, 0, 1, 1, 1, 1]


def test_filter_keeps_wanted_band_keys(spark):
    from touchline.functions.filters import likely_rows

    rows = spark.range(1000).selectExpr("id", "id % 100 AS bucket")
    wanted = spark.range(3).selectExpr("id AS bucket")
    left = [(r.id, r.bucket) for r in likely_rows(rows, wanted, ["bucket"]).collect()]
    assert all(i % 100 == b for i, b in left)
    assert {i for i in range(1000) if i % 100 < 3} <= {i for i, _ in left} and len(left) < 100
