"""Ingest jobs: what gets stored, restarts, reruns and keyed merges."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import extract as X
from touchline.operators import leagues as L
from touchline.plans import ingest, report
from touchline.sources import store
from touchline.sources import tables as S


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_ingest_writes_both_tables_and_quarantine(spark, odd, scratch):
    games = ingest.ingest_match_pages(spark, odd, scratch)
    pages = S.match_pages(spark, odd)
    assert _rows(games) == _rows(X.ingest_rows(pages))
    stored_games = store.read_games(spark, scratch)
    stored_bonus = store.read_bonus(spark, scratch)
    assert stored_games.count() == games.count() == stored_bonus.count()
    assert stored_games.join(stored_bonus, "page_id", "left_anti").count() == 0
    quarantined = store.read_quarantine(spark, scratch)
    assert _rows(quarantined, ["page_id", "reason"]) == \
        _rows(X.quarantine_bad_pages(pages), ["page_id", "reason"])
    run = os.listdir(os.path.join(scratch, store.COMMITS))
    assert len(run) == 1
    assert os.path.isdir(os.path.join(scratch, store.COMMITS, run[0], "table=games",
                                      "season_nb=1"))


def test_two_appended_batches_equal_one(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(src, "match_pages.parquet"))
    half = table.num_rows // 2
    parts = []
    for i, piece in enumerate([table.slice(0, half), table.slice(half)]):
        d = os.path.join(scratch, f"part{i}")
        os.makedirs(d)
        pq.write_table(piece, os.path.join(d, "match_pages.parquet"))
        parts.append(d)
    two = os.path.join(scratch, "two")
    for d in parts:
        ingest.ingest_match_pages(spark, d, two)
    one = os.path.join(scratch, "one")
    ingest.ingest_match_pages(spark, src, one)
    assert _rows(store.read_games(spark, two)) == _rows(store.read_games(spark, one))
    assert _rows(store.read_bonus(spark, two)) == _rows(store.read_bonus(spark, one))


def test_append_history_keeps_every_row(spark, odd, scratch):
    out = ingest.append_history(spark, odd, scratch)
    history = S.games_history(spark, odd)
    new = X.ingest_rows(S.match_pages(spark, odd))
    assert out.count() == history.count() + new.count()
    assert out.where(F.col("page_id").isNull()).count() == history.count()
    assert out.where(F.col("page_id").isNull() & F.col("h_awarded_goals").isNull()).count() == \
        history.where(F.col("h_awarded_goals").isNull()).count()


def _page_batches(src, scratch, n=2):
    """Copies of a table folder, each with one slice of the match pages."""
    import shutil
    table = pq.read_table(os.path.join(src, "match_pages.parquet"))
    folders = []
    for i in range(n):
        folder = os.path.join(scratch, f"batch{i}")
        os.makedirs(folder)
        for name in ("games_history.parquet", "bonus_history.parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(folder, name))
        pq.write_table(table.slice(i * table.num_rows // n, (i + 1) * table.num_rows // n
                                   - i * table.num_rows // n),
                       os.path.join(folder, "match_pages.parquet"))
        folders.append(folder)
    return folders


def _stopping(step, left):
    """``step``, which works ``left[0]`` times and then stops the job."""
    def call(*args, **kwargs):
        if left[0] == 0:
            raise InterruptedError
        left[0] -= 1
        return step(*args, **kwargs)
    return call


@pytest.mark.parametrize("job", ["resume_ingest_after_stop", "append_history"])
def test_stopped_at_every_write(spark, odd, scratch, monkeypatch, job):
    """The job stops at its 1st, 2nd, ... write or rename; then it runs again, and once more."""
    run, left = getattr(ingest, job), [0]
    monkeypatch.setattr(store, "append", _stopping(store.append, left))
    monkeypatch.setattr(store, "rename", _stopping(store.rename, left))
    out, stops = os.path.join(scratch, "store"), 0
    first, second = _page_batches(odd, scratch)
    for folder in (first, second, first):
        for allowed in range(20):
            left[0] = allowed
            try:
                run(spark, folder, out)
                break
            except InterruptedError:
                stops += 1
    assert stops >= 7
    history, pages = S.games_history(spark, odd), X.ingest_rows(S.match_pages(spark, odd))
    games, bonus = store.read_games(spark, out), store.read_bonus(spark, out)
    assert _rows(games.where("page_id is not null"), ["page_id"]) == _rows(pages, ["page_id"])
    assert games.where("page_id is null").count() == history.count()
    assert _rows(bonus.where("page_id is not null"), ["page_id"]) == _rows(pages, ["page_id"])
    assert bonus.where("page_id is null").count() == S.bonus_history(spark, odd).count()


def test_second_run_of_skip_known_matches_adds_nothing(spark, odd, scratch):
    kept = ingest.skip_known_matches(spark, odd, scratch).count()
    assert ingest.skip_known_matches(spark, odd, scratch).count() == 0
    assert store.read_games(spark, scratch).count() == kept > 0


def test_an_older_fetch_never_replaces_a_newer_one(spark, odd, scratch):
    from datetime import datetime
    current = spark.createDataFrame([("L", 1, 1, 1, "a", "b", 5, datetime(2024, 3, 1), "march"),
                                     ("L", 1, 1, 2, "a", "b", None, None, "history")],
                                    "league_id string, season_nb long, division long, "
                                    "game_season_nb long, h_teamid string, v_teamid string, "
                                    "page_id long, fetched_at timestamp, source string")
    late = spark.createDataFrame([("L", 1, 1, 1, "a", "b", 9, datetime(2024, 1, 1), "january"),
                                  ("L", 1, 1, 2, "a", "b", 7, datetime(2024, 1, 1), "january")],
                                 current.schema)
    merged = ingest._merged(current, late).collect()
    assert sorted(r.source for r in merged) == ["january", "march"]


def test_dedupe_keeps_page_ids_and_bonus_rows(spark, odd, scratch):
    from touchline.plans import history
    ingest.append_history(spark, odd, scratch)
    bonus, pages = store.read_bonus(spark, scratch).count(), store.read_games(spark, scratch)
    with_page = pages.where("page_id is not null").select(*schemas.MATCH_KEY).distinct().count()
    history.dedupe_stored_history(spark, odd, scratch)
    games = store.read_games(spark, scratch)
    assert games.select(*schemas.MATCH_KEY).distinct().count() == games.count()
    assert 0 < games.where("page_id is not null").count() <= with_page
    assert store.read_bonus(spark, scratch).count() == bonus
    ingest.append_history(spark, odd, scratch)  # knows the history, and the pages that stayed
    assert store.read_games(spark, scratch).where("page_id is null").count() == \
        games.where("page_id is null").count()


def test_import_of_renamed_exports(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    out = ingest.import_old_exports(spark, src, scratch)
    rows = out.collect()
    raw = spark.read.parquet(os.path.join(src, "bonus_export.parquet"))
    cards = {r.match_id: r for r in raw.distinct().collect()}
    known = [r for r in rows if r.cards == "ok"]
    assert known and all((r.h_defenseurs5, r.v_defenseurs4, r.h_valise) == (
        cards[r.match_id].h_5defenseurs, cards[r.match_id].v_4defenseurs,
        cards[r.match_id].h_valise) for r in known)
    assert any(r.h_defenseurs5 for r in known)
    assert len({tuple(r)[:6] for r in rows}) == len(rows) == store.read_games(spark, scratch).count()
    assert store.read_bonus(spark, scratch).count() == len(known)
    again = ingest.import_old_exports(spark, src, scratch)
    assert _rows(again.select(*schemas.MATCH_KEY)) == _rows(out.select(*schemas.MATCH_KEY))
    assert store.read_games(spark, scratch).count() == len(rows)
    with pytest.raises(ValueError, match="h_awarded_goals"):
        S.renamed(spark, src, "games_export", schemas.GAMES_HISTORY, {})


def test_skip_known_matches(spark, odd, scratch):
    kept = ingest.skip_known_matches(spark, odd, scratch)
    history = S.games_history(spark, odd)
    assert kept.join(history, schemas.MATCH_KEY, "left_semi").count() == 0
    assert kept.select(*schemas.MATCH_KEY).distinct().count() == kept.count()
    valid = X.ingest_rows(S.match_pages(spark, odd))
    fresh = valid.join(history, schemas.MATCH_KEY, "left_anti")
    assert kept.count() == fresh.select(*schemas.MATCH_KEY).distinct().count()


def test_upserts_are_idempotent(spark, odd, scratch):
    first = _rows(ingest.upsert_games_by_match_key(spark, odd, scratch))
    second = _rows(ingest.upsert_games_by_match_key(spark, odd, scratch))
    assert first == second
    keys = {r[:6] for r in first}
    assert len(keys) == len(first)
    b1 = _rows(ingest.upsert_bonus_by_match_key(spark, odd, scratch + "/b"))
    b2 = _rows(ingest.upsert_bonus_by_match_key(spark, odd, scratch + "/b"))
    assert b1 == b2 and len({r[:6] for r in b1}) == len(b1)


def test_export_by_league_round_trip(spark, odd, scratch):
    out = report.export_report_by_league(spark, odd, scratch)
    direct = report.remaining_bonus_report(spark, odd, scratch + "/direct")
    assert _rows(out.drop("league_id")) == _rows(direct)
    assert out.schema["league_id"].dataType.simpleString() == "string"
    leagues = {d for d in os.listdir(scratch) if d.startswith("league=")}
    written = out.select("league_id").distinct().collect()
    assert leagues == {f"league={r.league_id}" for r in written}


def test_raise_mode_writes_nothing(spark, odd, scratch):
    with pytest.raises(ValueError):
        ingest.ingest_match_pages(spark, odd, scratch, on_error="raise")
    assert not os.path.exists(os.path.join(scratch, store.COMMITS))


def test_allowances_from_nested_json(spark, scratch):
    from touchline.operators import bonuses as B
    path = os.path.join(scratch, "bonus.json")
    with open(path, "w") as f:
        f.write('{"4_players": {"valise": 1, "ubereats": 1},\n'
                ' "6_players": {"valise": 1, "ubereats": 2, "suarez": 1, "zahia": 1,'
                ' "miroir": 1, "decat": 1}}')
    got = sorted(tuple(r) for r in S.load_allowances_json(spark, path).collect())
    want = sorted(tuple(r) for r in B.allowances_from_mapping(spark).where(
        "nb_players in (4, 6)").collect())
    assert got == want


def test_league_size_check(spark):
    from touchline.operators import leagues as L
    ok = spark.createDataFrame([("A", "x", 1, 1, 6, None)], schemas.LEAGUES)
    L.require_valid_sizes(ok)
    bad = spark.createDataFrame([("A", "x", 1, 1, 5, None)], schemas.LEAGUES)
    with pytest.raises(ValueError):
        L.require_valid_sizes(bad)


def _tables_copy(src, dest, keep_leagues=None):
    """A table folder like ``src`` whose match pages are limited to some leagues."""
    import shutil
    os.makedirs(dest)
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "match_pages.parquet":
            shutil.copyfile(os.path.join(src, name), os.path.join(dest, name))
    table = pq.read_table(os.path.join(src, "match_pages.parquet"))
    if keep_leagues is not None:
        import pyarrow.compute as pc
        table = table.filter(pc.is_in(table["league_id"], value_set=__import__("pyarrow").array(
            sorted(keep_leagues))))
    pq.write_table(table, os.path.join(dest, "match_pages.parquet"))
    if keep_leagues is not None:
        import pyarrow as pa
        import pyarrow.compute as pc
        teams = pq.read_table(os.path.join(src, "teams.parquet"))
        prefix = pc.list_element(pc.split_pattern(teams["team_id"], "_"), 0)
        teams = teams.filter(pc.is_in(prefix, value_set=pa.array(sorted(keep_leagues))))
        pq.write_table(teams, os.path.join(dest, "teams.parquet"))
    return dest


def test_export_replaces_only_leagues_of_the_run(spark, odd, scratch):
    out_dir = os.path.join(scratch, "export")
    full = report.export_report_by_league(spark, odd, out_dir)
    leagues = sorted(r.league_id for r in full.select("league_id").distinct().collect())
    one = leagues[0]
    before = {d: sorted(os.listdir(os.path.join(out_dir, d))) for d in os.listdir(out_dir)
              if d.startswith("league=")}
    subset = _tables_copy(odd, os.path.join(scratch, "subset"), {one})
    report.export_report_by_league(spark, subset, out_dir)
    after = {d: sorted(os.listdir(os.path.join(out_dir, d))) for d in os.listdir(out_dir)
             if d.startswith("league=")}
    assert set(after) == set(before)
    for d in before:
        if d != f"league={one}":
            assert after[d] == before[d]


def test_upsert_rewrites_only_touched_seasons(spark, odd, scratch):
    first, second = _page_batches(odd, scratch)
    out = os.path.join(scratch, "store")
    ingest.upsert_games_by_match_key(spark, first, out)
    commits = os.path.join(out, "by_key", "commits")
    before = set(os.listdir(commits))
    ingest.upsert_games_by_match_key(spark, second, out)
    run, = set(os.listdir(commits)) - before
    touched = {f"season_nb={r.season_nb}" for r in
               X.ingest_rows(S.match_pages(spark, second)).select("season_nb").distinct().collect()}
    for table in ("games_by_key", "bonus_by_key"):
        found = os.listdir(os.path.join(commits, run, f"table={table}"))
        assert {d for d in found if d.startswith("season_nb=")} == touched


def test_upsert_stopped_at_every_write(spark, odd, scratch, monkeypatch):
    first, second = _page_batches(odd, scratch)
    whole, out, stops = os.path.join(scratch, "whole"), os.path.join(scratch, "store"), 0
    for folder in (first, second):
        want = _rows(ingest.upsert_games_by_match_key(spark, folder, whole))
    left = [0]
    for name in ("append", "rename"):
        monkeypatch.setattr(store, name, _stopping(getattr(store, name), left))
    for folder in (first, second):
        for allowed in range(20):
            left[0] = allowed
            try:
                got = _rows(ingest.upsert_games_by_match_key(spark, folder, out))
                break
            except InterruptedError:
                stops += 1
    assert got == want and stops >= 6


def test_compacted_store_has_the_same_rows(spark, odd, scratch):
    first, second = _page_batches(odd, scratch)
    out = os.path.join(scratch, "store")
    for folder in (first, second):
        ingest.append_history(spark, folder, out)
    read = lambda: [sorted(map(repr, table(spark, out).collect())) for table in (store.read_games, store.read_bonus,
                                                          store.read_quarantine)]
    want = read()
    store.compact(spark, out)
    assert read() == want
    assert store.generation(spark, out) == 1
    ingest.append_history(spark, second, out)
    assert read() == want


def test_a_rewrite_never_hides_a_commit_made_meanwhile(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "url", "reason", "detail")],
                                 "page_id long, url string, reason string, detail string")
    store.commit(spark, scratch, "one", quarantine=rows)
    append = store.append

    def meanwhile(*args):
        append(*args)
        monkeypatch.setattr(store, "append", append)
        store.commit(spark, scratch, "two", quarantine=rows)

    monkeypatch.setattr(store, "append", meanwhile)
    with pytest.raises(RuntimeError, match="changed during"):
        store.compact(spark, scratch)
    assert store.read_quarantine(spark, scratch).count() == 2


def test_a_batch_reads_only_stored_ids_in_its_range(spark, odd, scratch):
    ingest.append_history(spark, odd, scratch)
    batch = spark.createDataFrame([(7,), (9,)], "page_id long")
    known = store.committed_pages(spark, scratch, batch)
    plan = known._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(page_id,7)" in plan and "LessThanOrEqual(page_id,9)" in plan


def test_only_chosen_weeks_are_parsed(spark, odd, scratch):
    pages, leagues = S.match_pages(spark, odd), S.leagues(spark, odd)
    one = leagues.where("nb_players in (4, 6, 8, 10)").limit(1).withColumn(
        "matchweeks", F.array(F.lit(3).cast("long")))
    every = one.withColumn("matchweeks", F.lit(None).cast("array<bigint>"))
    for chosen in (one, every, leagues):
        want = _rows(L.select_pages(pages, chosen, True), ["page_id"])
        likely = _rows(L.likely_pages(pages, chosen), ["page_id"])
        assert set(want) <= set(likely) and len(likely) == len(set(likely)) <= len(want) + 2


def test_page_jobs_run_from_a_stored_parse(spark, odd, scratch):
    parsed = ingest.stage_parsed(spark, odd, os.path.join(scratch, "parsed"))
    assert "html" not in parsed.columns
    pages = S.match_pages(spark, odd)
    for job in (X.ingest_rows, X.build_bonuses, X.quarantine_bad_pages, X.extract_scorers,
                X.extract_bonus_labels, X.extract_match_header, X.team_directory):
        assert _rows(job(parsed)) == _rows(job(pages)), job.__name__


def test_pages_saved_as_html_files(spark, scratch):
    import datetime as dt

    from pagekit import golden_pages

    folder = os.path.join(scratch, "html")
    os.makedirs(folder)
    manifest = []
    for page_id, url, league, season, division, week, fetched, html in golden_pages():
        name = f"page-{page_id}.html"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(html)
        manifest.append((name, page_id, url, league, season, division, week, fetched))
    manifest.append(("missing.html", 99, "u", "LG", 1, 1, 1, dt.datetime(2024, 1, 2)))
    mf = spark.createDataFrame(manifest, "file_name string, page_id long, url string, "
                               "league_id string, season_nb long, division long, "
                               "game_season_nb long, fetched_at timestamp")
    pages = S.match_pages_from_files(spark, os.path.join(folder, "*.html"), mf)
    assert {r.page_id for r in X.ingest_rows(pages).collect()} == {1, 2, 3, 4}
    assert [(r.page_id, r.reason) for r in X.quarantine_bad_pages(pages).collect()] == \
        [(99, "no_html")]
