"""Ingest jobs: saved match pages -> stored games and bonus rows.

Every job parses a page batch exactly once into a *staged* table written under
the store (``batches/<run>``). The staged table holds, per page, its rejection
reason (if any) and both stored rows; it cuts the lineage, so the writes that
follow re-read files instead of re-parsing, and a lost executor only costs the
tasks of the stage it ran. Pages are validated before either table is written;
the bonus rows are always written before the games rows, so the report's inner
join can never see a games row whose bonus row is missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import extract as X
from touchline.operators import history as H
from touchline.operators import leagues as L
from touchline.operators import pages as P
from touchline.operators import redesigns as D
from touchline.session import fresh_store
from touchline.session import staged as written
from touchline.sources import store
from touchline.sources import tables as S

GAMES_OUT = ["page_id"] + schemas.GAMES_COLUMNS


def staged_rows(pages: DataFrame) -> DataFrame:
    """Per page: reason (null when ingestible), detail, games and bonus values."""
    parsed = P.with_keys(P.with_validation(P.page_rows(pages, P.FULL_CONTEXT)))
    detail = F.when(F.col("reason") == "unknown_bonus", P.reject_detail())
    return parsed.select(
        "page_id", "url", "fetched_at", "reason", detail.alias("detail"),
        *P.games_columns(), *P.bonus_counter_columns())


def stage_parsed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every saved match page once and store the parsed facts without the html.

    Every page job accepts the stored table in place of the raw one, so a
    deployment pays for the HTML pass once per page and runs each report over
    a table a fraction of the size.
    """
    out_dir = out_dir or fresh_store(spark, "parsed_pages")
    P.page_rows(S.match_pages(spark, tables_dir), P.FULL_CONTEXT).write.mode(
        "errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def stage(spark: SparkSession, pages: DataFrame, store_dir: str, run: str | None = None) -> str:
    """Parse the batch once and write its staged rows; returns the staged folder."""
    path = os.path.join(store_dir, store.BATCHES, run or uuid.uuid4().hex[:12])
    staged_rows(pages).write.mode("errorifexists").parquet(path)
    return path


def commit_staged(spark: SparkSession, staged: DataFrame, store_dir: str) -> DataFrame:
    """Store a batch's games and bonus rows and its rejects in one commit.

    Pages that an earlier commit holds are left out, so a batch can be given again after a
    stop. Returns the games rows of all ingestible pages of the batch.
    """
    new = staged.join(store.committed_pages(spark, store_dir, staged), "page_id", "left_anti")
    ok = new.where(F.col("reason").isNull())
    store.commit(
        spark, store_dir, f"pages-{uuid.uuid4().hex[:12]}",
        quarantine=new.where(F.col("reason").isNotNull()).select("page_id", "url", "reason",
                                                                 "detail"),
        bonus=ok.select(*store.BONUS_STORED), games=ok.select(*store.GAMES_STORED))
    return staged.where(F.col("reason").isNull()).select(*GAMES_OUT)


def ingest_pages(spark: SparkSession, pages: DataFrame, store_dir: str,
                 on_error: str = "reject", choose=None) -> tuple[DataFrame, DataFrame]:
    """Stage, validate and commit a page batch; returns its games rows and staged rows.

    With ``on_error="raise"`` a batch holding any rejected page fails before either table is
    written. ``choose`` picks among the parsed rows, which are small: a join there doesn't
    move any html.
    """
    staged = spark.read.parquet(stage(spark, pages, store_dir))
    if choose:
        staged = choose(staged)
    if on_error == "raise":
        bad = staged.where(F.col("reason").isNotNull()).select("page_id", "reason").limit(5)
        found = bad.collect()
        if found:
            listed = ", ".join(f"{r.page_id}: {r.reason}" for r in found)
            raise ValueError(f"pages cannot be ingested ({listed}); nothing was written")
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'raise'")
    return commit_staged(spark, staged, store_dir), staged


def ingest_match_pages(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       on_error: str = "reject") -> DataFrame:
    """Ingest every saved match page: games and bonus rows appended, rejects quarantined."""
    store_dir = store_dir or fresh_store(spark, "ingest")
    games, _ = ingest_pages(spark, S.match_pages(spark, tables_dir), store_dir, on_error)
    return games


def ingest_league_matchweeks(spark: SparkSession, tables_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Ingest the pages of every configured league's chosen matchweeks.

    Configuration rows with a league size the game does not allow are written
    to ``league_quarantine`` and select nothing.
    """
    store_dir = store_dir or fresh_store(spark, "ingest_leagues")
    leagues = S.leagues(spark, tables_dir)
    checked = L.validate_league_configs(leagues)
    checked.where(~F.col("valid")).write.mode("append").parquet(
        os.path.join(store_dir, "league_quarantine"))
    _, staged = ingest_pages(
        spark, L.likely_pages(S.match_pages(spark, tables_dir), leagues), store_dir,
        choose=lambda rows: written(L.select_pages(rows, leagues, check_size=True), "chosen_pages"))
    return staged.groupBy(*schemas.DIVISION_KEY).agg(
        F.array_sort(F.collect_set(F.when(F.col("reason").isNull(), F.col("game_season_nb"))))
        .alias("weeks"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def append_history(spark: SparkSession, tables_dir: str,
                   store_dir: str | None = None) -> DataFrame:
    """Stored history plus a newly ingested batch, every row kept."""
    store_dir = store_dir or fresh_store(spark, "append_history")
    store.import_history(spark, store_dir, S.games_history(spark, tables_dir),
                         S.bonus_history(spark, tables_dir))
    ingest_pages(spark, S.match_pages(spark, tables_dir), store_dir)
    return store.read_games(spark, store_dir)


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Ingest the pages that no earlier run has committed; returns the batch's rows as stored.

    History and pages are committed by one rename each, so a run can stop anywhere and be
    started again, with the same pages or with more, and every row is stored once.
    """
    store_dir = store_dir or fresh_store(spark, "resume_ingest")
    store.import_history(spark, store_dir, S.games_history(spark, tables_dir),
                         S.bonus_history(spark, tables_dir))
    batch, _ = ingest_pages(spark, S.match_pages(spark, tables_dir), store_dir)
    low, high = batch.agg(F.min("page_id"), F.max("page_id")).first()
    games = store.read_games(spark, store_dir).where(F.col("page_id").between(low, high)) \
        .join(batch.select("page_id"), "page_id", "left_semi")
    return games.select("page_id", "match_id", "h_teamid", "v_teamid", "h_total_goals",
                        "v_total_goals", "game_season_nb")


def skip_known_matches(spark: SparkSession, tables_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """Ingest only matches whose key is not stored yet, one page (the latest) per key.

    A match is known when the history files or the store itself have it.
    """
    store_dir = store_dir or fresh_store(spark, "skip_known")
    path = stage(spark, S.match_pages(spark, tables_dir), store_dir)
    staged = spark.read.parquet(path).where(F.col("reason").isNull())
    known = S.games_history(spark, tables_dir).select(*schemas.MATCH_KEY).unionByName(
        store.read_games(spark, store_dir).select(*schemas.MATCH_KEY))
    new = staged.join(known, schemas.MATCH_KEY, "left_anti")
    kept_ids = P.latest_per_match_key(
        new.select(*schemas.MATCH_KEY, "page_id", "fetched_at")).select("page_id")
    chosen = written(staged.join(kept_ids, "page_id", "left_semi"), "new_matches")
    store.commit(spark, store_dir, f"new-{uuid.uuid4().hex[:12]}",
                 bonus=chosen.select(*store.BONUS_STORED), games=chosen.select(*store.GAMES_STORED))
    return chosen.select("page_id", *schemas.MATCH_KEY, "match_id", "h_total_goals",
                         "v_total_goals")


def import_old_exports(spark: SparkSession, tables_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """Matches of another machine's export files that the history doesn't have, now stored.

    The export uses column names of its own, which ``schemas.EXPORT_NAMES`` explains; a
    missing column that it doesn't explain stops the job. A match's cards are known
    (``cards`` is ok) if one bonus row, and no other match, has its match_id; other bonus
    rows go to the side table ``ambiguous_bonus``. A second run on one store adds nothing.
    """
    store_dir = store_dir or fresh_store(spark, "import_exports")
    games = S.renamed(spark, tables_dir, "games_export", schemas.GAMES_HISTORY)
    bonus = S.renamed(spark, tables_dir, "bonus_export", schemas.BONUS_HISTORY)
    found = written(H.matches_of_export(games, bonus, S.games_history(spark, tables_dir)), "exports")
    stored = store.read_games(spark, store_dir).select(*schemas.MATCH_KEY)
    new = written(found.join(stored, schemas.MATCH_KEY, "left_anti"), "new_exports")
    if not new.isEmpty():
        page = F.lit(None).cast("bigint").alias("page_id")
        ids = new.where(F.col("cards") == "ambiguous").select("match_id").distinct()
        store.commit(
            spark, store_dir, f"exports-{uuid.uuid4().hex[:12]}",
            games=new.select(page, *schemas.GAMES_COLUMNS),
            bonus=new.where(F.col("cards") == "ok").select(
                page, *[c for c in store.BONUS_STORED if c != "page_id"]),
            ambiguous_bonus=bonus.distinct().join(ids, "match_id", "left_semi"))
    return found.select(*schemas.MATCH_KEY, "match_id", "h_total_goals", "h_awarded_goals",
                        "v_total_goals", "v_awarded_goals", "cards", *schemas.BONUS_COLUMNS)


def recover_pages_without_week(spark: SparkSession, tables_dir: str,
                               store_dir: str | None = None) -> DataFrame:
    """Ingest pages that lost their matchweek, taking it from the results pages that link to them.

    One row per page without a matchweek, with what became of it: recovered, no_link, conflict
    (links of several weeks) or the check that it fails. Recovered pages that the store doesn't
    hold yet are added, also those that an earlier run rejected; a second run adds nothing.
    """
    store_dir = store_dir or fresh_store(spark, "recover_pages")
    lost = P.page_rows(S.match_pages(spark, tables_dir).where(F.col("game_season_nb").isNull()),
                       P.FULL_CONTEXT).drop("game_season_nb")
    weeks = X.extract_results_links(S.results_pages(spark, tables_dir)) \
        .groupBy(F.col("match_url").alias("url")).agg(
            F.min("matchweek").alias("game_season_nb"), F.max("matchweek").alias("last_week"))
    dated = P.with_keys(P.with_validation(lost.join(weeks, "url", "left")))
    status = (F.when(F.col("game_season_nb").isNull(), "no_link")
              .when(F.col("game_season_nb") != F.col("last_week"), "conflict")
              .otherwise(F.coalesce("reason", F.lit("recovered"))))
    rows = written(dated.select("page_id", "url", status.alias("status"), *P.games_columns(),
                                *P.bonus_counter_columns()), "pages_without_week")
    recovered = F.col("status") == "recovered"
    new = written(rows.where(recovered).join(store.read_games(spark, store_dir).select("page_id"),
                                             "page_id", "left_anti"), "recovered_pages")
    if not new.isEmpty():
        store.commit(spark, store_dir, f"recovered-{uuid.uuid4().hex[:12]}",
                     bonus=new.select(*store.BONUS_STORED), games=new.select(*store.GAMES_STORED))
    week = F.when(~F.col("status").isin("no_link", "conflict"), F.col("game_season_nb"))
    return rows.select("page_id", "url", "status", week.alias("matchweek"), *[
        F.when(recovered, F.col(c)).alias(c)
        for c in ("match_id", "h_teamid", "v_teamid", "h_total_goals", "v_total_goals")])


# -- keyed tables: one row per match key ----------------------------------------

KEYED_GAMES = [*schemas.MATCH_KEY, "match_id", "page_id", "fetched_at", "h_total_goals",
               "h_awarded_goals", "h_real_goals", "h_own_goals", "h_red_cards", "v_total_goals",
               "v_awarded_goals", "v_real_goals", "v_own_goals", "v_red_cards", "source"]
KEYED_BONUS = [*schemas.MATCH_KEY, "match_id", "page_id", "fetched_at", *schemas.BONUS_COLUMNS]


def _keyed_store(spark: SparkSession, store_dir: str | None) -> str:
    """The keyed tables' own folder: their rewrites must not replace the appended tables."""
    return os.path.join(store_dir or fresh_store(spark, "upsert"), "by_key")


def _merged(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of the seasons that ``incoming`` touches, one for each match key.

    The row with the latest (fetched_at, page_id) stays, stored or incoming; history rows
    have no fetch time and give way to any page.
    """
    touched = current.join(incoming.select("season_nb").distinct(), "season_nb", "left_semi")
    return P.latest_per_match_key(touched.unionByName(incoming))


def _latest_page_rows(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    path = stage(spark, S.match_pages(spark, tables_dir), store_dir)
    staged = spark.read.parquet(path).where(F.col("reason").isNull())
    return P.latest_per_match_key(staged.drop("url", "reason", "detail"))


def upsert_games_by_match_key(spark: SparkSession, tables_dir: str,
                              store_dir: str | None = None) -> DataFrame:
    """Merge ingested pages into a games table keyed by match key (latest fetch wins).

    The keyed table starts from the history with copies collapsed. Later runs write only the
    seasons that their pages touch, games and bonus rows in one commit: a run can stop
    anywhere, and rerunning changes nothing.
    """
    store_dir = _keyed_store(spark, store_dir)
    latest = _latest_page_rows(spark, tables_dir, store_dir)
    incoming = latest.withColumn("source", F.lit("page")).select(*KEYED_GAMES)
    bonus_in = latest.select(*KEYED_BONUS)
    if not store.committed(spark, store_dir, "keyed-history"):
        history = H.dedupe_stored_history(S.games_history(spark, tables_dir)).select(
            *schemas.MATCH_KEY, "match_id", F.lit(None).cast("bigint").alias("page_id"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            *[c for c in KEYED_GAMES if c.startswith(("h_", "v_")) and c not in
              ("h_teamid", "v_teamid")], F.lit("history").alias("source"))
        store.commit(spark, store_dir, "keyed-history", rewrite=True, games_by_key=history)
    games = store.read_seasons(spark, store_dir, "games_by_key", incoming.schema)
    bonus = store.read_seasons(spark, store_dir, "bonus_by_key", bonus_in.schema)
    store.commit(spark, store_dir, f"keyed-{uuid.uuid4().hex[:12]}", rewrite=True,
                 games_by_key=_merged(games, incoming), bonus_by_key=_merged(bonus, bonus_in))
    out = store.read_seasons(spark, store_dir, "games_by_key", incoming.schema)
    return out.select(*schemas.MATCH_KEY, "match_id", "h_total_goals", "v_total_goals", "source")


def upsert_bonus_by_match_key(spark: SparkSession, tables_dir: str,
                              store_dir: str | None = None) -> DataFrame:
    """Merge the latest bonus row of every match key into a keyed bonus table."""
    store_dir = _keyed_store(spark, store_dir)
    bonus_in = _latest_page_rows(spark, tables_dir, store_dir).select(*KEYED_BONUS)
    bonus = store.read_seasons(spark, store_dir, "bonus_by_key", bonus_in.schema)
    store.commit(spark, store_dir, f"keyed-{uuid.uuid4().hex[:12]}", rewrite=True,
                 bonus_by_key=_merged(bonus, bonus_in))
    out = store.read_seasons(spark, store_dir, "bonus_by_key", bonus_in.schema)
    return out.select(*schemas.MATCH_KEY, "page_id", "h_ubereats", "v_ubereats", "h_valise",
                      "v_valise")


def ingest_redesigned_pages(spark: SparkSession, tables_dir: str,
                            store_dir: str | None = None) -> DataFrame:
    """Matches, goals and cards from pages of site builds that name their classes anew.

    The names are found from matches that were also saved in the known layout. The store gets
    them as table ``build_classes``, rejected pages as ``quarantine`` and builds whose names
    can't all be found as ``builds_left_out``.
    """
    store_dir = store_dir or fresh_store(spark, "redesigned")
    pages = S.read_table(spark, tables_dir, "redesigned_pages")
    names = written(D.build_class_names(pages, S.match_pages(spark, tables_dir)), "build_classes")
    builds = written(D.usable_builds(names), "usable_builds")
    checked = written(D.read_redesigned_pages(pages, builds), "redesigned_pages")
    left_out = pages.groupBy("build").agg(F.count(F.lit(1)).alias("pages")) \
        .join(builds, "build", "left_anti")
    detail = F.when(F.col("reason") == "unknown_bonus", P.reject_detail())
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "page_id", "url", "build", "reason", detail.alias("detail"))
    store.commit(spark, store_dir, f"redesigned-{uuid.uuid4().hex[:12]}", build_classes=names,
                 quarantine=rejected, builds_left_out=left_out)
    return D.redesigned_matches(checked)
