"""Table layouts, bonus vocabularies and page selectors shared by every job.

Stored tables keep the layout of the existing `games` and `bonus` files.
Inputs are read with these declared schemas rather than inferred ones, so a
file whose types drift fails loudly at the scan instead of changing a column's
type downstream; stored history files, whose counter types were never fixed,
are read with their own schema and cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Collision-free key of one match: the stored `match_id` has no matchweek and
# truncates team names, so two different matches can share it.
MATCH_KEY = ["league_id", "season_nb", "division", "game_season_nb", "h_teamid", "v_teamid"]
DIVISION_KEY = ["league_id", "season_nb", "division"]

# League sizes the game allows.
VALID_SIZES = [4, 6, 8, 10]

# Bonus cards the page parser recognises, in the game's own spelling.
KNOWN_BONUSES = [
    "valise", "ubereats", "suarez", "zahia", "miroir", "chapron", "tonton", "decat",
    "5défenseurs", "4défenseurs", "capitaine",
]
# Cards that get a stored counter (the captain card is counted but never stored).
STORED_BONUSES = [
    "valise", "ubereats", "suarez", "zahia", "miroir", "chapron", "tonton", "decat",
    "5défenseurs", "4défenseurs",
]
# Cards whose season stock the remaining-bonus report tracks.
QUERIED_BONUSES = ["valise", "ubereats", "suarez", "zahia", "miroir", "chapron", "tonton", "decat"]

# Stored counter column suffix for each stored card (formation cards are renamed
# so the columns need no quoting).
COUNTER_SUFFIX = {b: b for b in STORED_BONUSES}
COUNTER_SUFFIX["5défenseurs"] = "defenseurs5"
COUNTER_SUFFIX["4défenseurs"] = "defenseurs4"
STORED_COUNTERS = [COUNTER_SUFFIX[b] for b in STORED_BONUSES]
BONUS_COLUMNS = [f"h_{c}" for c in STORED_COUNTERS] + [f"v_{c}" for c in STORED_COUNTERS]

# Label rewrites applied after lower-casing and removing white space, in order.
LABEL_REWRITES = [("chapronrouge", "chapron"), ("lavaliseànanard", "valise")]

# Season stock of each card by league size, as the game publishes it; a card
# absent for a size has a stock of 0.
DEFAULT_ALLOWANCES = {
    4: {"valise": 1, "ubereats": 1},
    6: {"valise": 1, "ubereats": 2, "suarez": 1, "zahia": 1, "miroir": 1, "decat": 1},
    8: {"valise": 1, "ubereats": 3, "suarez": 1, "zahia": 1, "miroir": 1, "decat": 1,
        "chapron": 1, "tonton": 1},
    10: {"valise": 1, "ubereats": 3, "suarez": 2, "zahia": 1, "miroir": 1, "decat": 1,
         "chapron": 1, "tonton": 1},
}

# Goal icon colours on a match page (svg fill attribute).
ICON_COLOURS = {"#696773": "real", "#45c945": "awarded", "#ef1728": "saved"}

# Quarantine reasons, in the order they are checked.
REJECT_REASONS = ["no_html", "no_matchweek", "no_panel", "teams", "managers", "score", "scorer",
                  "unknown_bonus"]


def _fields(spec: str) -> StructType:
    types = {"string": StringType(), "long": LongType(), "int": IntegerType(),
             "timestamp": TimestampType(), "array<long>": ArrayType(LongType())}
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ]))
    return StructType(out)


MATCH_PAGES = _fields(
    "page_id long, url string, league_id string, season_nb long, division long, "
    "game_season_nb long, fetched_at timestamp, html string")
RESULTS_PAGES = _fields(
    "page_id long, url string, league_id string, season_nb long, division long, "
    "fetched_at timestamp, html string")
LEAGUES = _fields(
    "league_id string, results_link string, season_nb long, division long, nb_players int, "
    "matchweeks array<long>")
TEAMS = _fields("team_id string, nb_players int")
ALLOWANCES = _fields("nb_players int, bonus string, allowance long")
TEAM_REQUESTS = _fields(
    "request_id long, asked_at timestamp, league_id string, season_nb long, team_name string")
REDESIGNED_PAGES = StructType([*MATCH_PAGES.fields, StructField("build", StringType())])
CRAWLED_PAGES = _fields("page_id long, url string, html string")

GAMES_COUNTERS = ["total_goals", "awarded_goals", "real_goals", "own_goals", "red_cards"]
GAMES_HISTORY = _fields(
    "match_id string, league_id string, division long, season_nb long, h_teamid string, "
    "v_teamid string, "
    + ", ".join(f"h_{c} long" for c in GAMES_COUNTERS) + ", "
    + ", ".join(f"v_{c} long" for c in GAMES_COUNTERS) + ", game_season_nb long")
BONUS_HISTORY = _fields("match_id string, " + ", ".join(f"{c} long" for c in BONUS_COLUMNS))

GAMES_COLUMNS = [f.name for f in GAMES_HISTORY.fields]

TABLE_SCHEMAS = {
    "match_pages": MATCH_PAGES,
    "corrected_pages": MATCH_PAGES,
    "redesigned_pages": REDESIGNED_PAGES,
    "results_pages": RESULTS_PAGES,
    "leagues": LEAGUES,
    "teams": TEAMS,
    "team_requests": TEAM_REQUESTS,
    "allowances": ALLOWANCES,
    "games_history": GAMES_HISTORY,
    "bonus_history": BONUS_HISTORY,
    "pages": CRAWLED_PAGES,
}

# Column names that an older exporter uses, and ours.
EXPORT_NAMES = {
    "h_game_goals": "h_awarded_goals",
    "v_game_goals": "v_awarded_goals",
    "h_5defenseurs": "h_defenseurs5",
    "v_5defenseurs": "v_defenseurs5",
    "h_4defenseurs": "h_defenseurs4",
    "v_4defenseurs": "v_defenseurs4",
}
