"""Answers to managers' requests by brute force, and pages whose classes are renamed for the test."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import extract as X
from touchline.operators import redesigns as D
from touchline.operators import seasons as N
from touchline.plans import history, ingest
from touchline.sources import tables as S


def renamed(html, build):
    """The page with every class value replaced by one that only this build uses (made up)."""
    name = lambda m: f'class="{hashlib.md5((build + m[1]).encode()).hexdigest()[:9]}"'
    return None if html is None else re.sub(r'class="([^"]*)"', name, html)


def test_renamed_classes_are_found(spark, data_dir):
    known = S.match_pages(spark, os.path.join(data_dir, "sf0.01")).where("page_id < 300")
    rows = [(*r[:7], renamed(r.html, b), b) for r in known.collect()
            for b in ["one" if r.page_id % 2 else "two"]]
    rows += [(*rows[0][:7], "<p class='x'>made up</p>", "tiny")]
    redesigned = spark.createDataFrame(rows, schemas.REDESIGNED_PAGES)
    few = known.where("page_id < 60")  # the matches that both layouts have
    builds = D.usable_builds(D.build_class_names(redesigned, few))
    assert {r.build for r in builds.collect()} == {"one", "two"}
    got = D.redesigned_matches(D.read_redesigned_pages(redesigned, builds)).drop(
        "build", "h_cards", "v_cards")
    want = X.ingest_rows(known).select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_redesigned_pages_agree_with_known_ones(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    urls = S.read_table(spark, tables, "redesigned_pages").select("page_id", "url")
    goals = ["url", "match_id", "h_total_goals", "v_total_goals"]
    got = ingest.ingest_redesigned_pages(spark, tables).join(urls, "page_id").select(*goals)
    pages = S.match_pages(spark, tables)
    known = {r.url: r for r in X.ingest_rows(pages).join(pages.select("page_id", "url"), "page_id")
             .select(*goals).collect()}
    assert all(known.get(r.url, r) == r for r in got.collect())


def test_requests_equal_a_plain_count(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    asked = {r.request_id: r.asked_at
             for r in S.read_table(spark, tables, "team_requests").collect()}
    pages = N.cards_of_pages(S.match_pages(spark, tables)).collect()
    stored = N.cards_of_history(S.games_history(spark, tables), S.bonus_history(spark, tables)).collect()
    sizes, stock = {}, {}
    for r in S.teams(spark, tables).where(F.col("nb_players").isin(4, 6, 8, 10)).collect():
        sizes.setdefault(r.team_id.replace(" ", "_"), set()).add(r.nb_players)
    for r in S.allowances(spark, tables).collect():
        stock[r.nb_players, r.bonus] = r.allowance
    answers = history.answer_team_requests(spark, tables).collect()
    assert sorted(r.request_id for r in answers) == sorted(asked)
    assert any(r.cards_left for r in answers)
    key = lambda r: tuple(r[c] for c in schemas.MATCH_KEY)
    for answer in answers:
        if answer.status != "found":
            assert answer.team_id is answer.cards_left is answer.unknown is None
            continue
        known = {key(r): r for r in stored}
        known |= {key(r): r for r in sorted(pages, key=lambda r: (r.fetched_at, r.page_id))
                  if r.fetched_at <= asked[answer.request_id]}
        own = [(r, s) for r in known.values() for s in "hv" if r[f"{s}_teamid"] == answer.team_id]
        (size,) = sizes[answer.team_id]
        left = [b for b in sorted(schemas.QUERIED_BONUSES)
                for _ in range(stock.get((size, b), 0) - sum(r[f"{s}_{b}"] for r, s in own))]
        assert (answer.cards_left, answer.unknown) == (left, sum(r.unknown for r, _ in own))
