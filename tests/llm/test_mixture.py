"""Targets against the plain resharing loop, and balance of the draws, on made-up rows."""

import random
from collections import defaultdict

import pytest

from touchline.llm.mixture import fly, mix_sources

SCHEMA = "doc_id bigint, text string, source string, mix int, size string, chance string"


def plain_targets(sizes):
    names = sorted((k for k in sizes if k is not None), key=lambda k: [ord(c) for c in k])
    names += [None] if None in sizes else []
    weights = {k: i % 3 + 1 for i, k in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weights[k] for k in free)
        over = {k for k in free if level * weights[k] > 3 * sizes[k]}
        if not over:
            targets |= {k: level * weights[k] for k in free}
            break
        targets |= {k: 3 * sizes[k] for k in over}
        left -= sum(3 * sizes[k] for k in over)
        free -= over
    return targets


def made_up_rows():
    rng = random.Random(4)
    names = ["big"] * 60 + ["a", "b", "c", "é", "z", "tiny", None, "", "\U0001F600", "\uFFFD"]
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(names), 1, "x", "y")
            for i in range(6000)]
    return rows + [(None, None, None, 1, "x", "y"), (1, "", "no words", 1, "x", "y"), rows[0],
                   rows[0], (9000, "long " * 50_000, "big", 1, "x", "y")]


def test_sources_meet_their_targets_and_reruns_agree(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(docs.repartition(5))
    assert out.columns == ["doc_id", "text", "source", "size", "chance", "mix"]
    got = out.collect()
    assert len(got) == len(rows)
    sizes, taken, seen = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.mix.size == len((r.text or "").split()) and 0 <= r.mix.copies <= 3
        assert r.mix.size or not r.mix.copies
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        seen[r.source] = (r.mix.source_size, r.mix.target)
    targets = plain_targets(sizes)
    for name, (size, target) in seen.items():
        assert size == sizes[name] and target == pytest.approx(targets[name])
        longest = max(r.mix.size for r in got if r.source == name)
        assert abs(taken[name] - target) <= 2 * longest
    again = mix_sources(docs.repartition(3)).collect()
    key = lambda rs: sorted((repr(r.doc_id), r.mix.size, r.mix.copies) for r in rs)
    assert key(again) == key(got)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_flight_keeps_count_and_words_and_is_fair():
    sizes = [random.Random(1).randrange(1, 900) for _ in range(40)]
    drawn = [0.0] * 40
    for run in range(3000):
        chances = [0.3] * 40
        undecided = fly(chances, sizes, random.Random(run).random)
        assert len(undecided) <= 2
        assert sum(chances) == pytest.approx(12)
        assert sum(c * s for c, s in zip(chances, sizes, strict=True)) == pytest.approx(
            0.3 * sum(sizes))
        drawn = [d + c for d, c in zip(drawn, chances, strict=True)]
    assert all(abs(d / 3000 - 0.3) < 0.05 for d in drawn)
