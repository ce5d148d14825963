"""Operators that turn captured season pages into typed, conformed tables.

Standings, advanced-statistics, poll and coach pages are captured line by
line as text. These operators keep the latest capture, drop the header lines
that repeat inside the body, pick the tournament entrants, parse numbers and
conform entity names across pages through the alias table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.functions.numbers import per_game, text_number
from bracketeer.functions.text import blank_to_zero_int, entrant_name, is_entrant, untag_name
from bracketeer.sources.tables import LIVE_SEASON, SEASON_TO_GAMES_CURRENT, SEASON_TO_GAMES_HISTORY

# Season totals of a standings line that have a per-game form.
TOTAL_COLUMNS = ["w", "l", "w_conf", "l_conf", "w_home", "l_home", "w_away", "l_away",
                 "tm_pts", "opp_pts", "mp", "fg", "fga", "fg3", "fg3a", "ft", "fta",
                 "orb", "trb", "ast", "stl", "blk", "tov", "pf"]

# Figures of an advanced-statistics line, in page order.
ADVANCED_COLUMNS = ["pace", "ortg", "ftr", "fg3a_rate", "ts_pct", "trb_pct", "ast_pct",
                    "stl_pct", "blk_pct", "efg_pct", "tov_pct", "orb_pct", "ft_per_fga"]

# Standings columns a cleaned line keeps, as text.
KEPT_STANDINGS_TEXT = ["g", "wl_pct", "srs", "sos", "tm_pts", "opp_pts", "tov", "pf"]

# Coach-page career counts.
COACH_COUNTS = ["tourney_apps", "sweet16_apps", "final4_apps", "titles"]

# Number of poll positions flagged as ranked.
TOP_N = 25


def latest_capture(lines: DataFrame) -> DataFrame:
    """Rows of each page's latest capture.

    The latest capture time per page is a partial aggregate (combined before
    its shuffle, so a page captured many times costs little); a semi join
    then keeps the matching rows. Adaptive execution broadcasts the per-page
    times when they are small and splits a skewed page otherwise.
    """
    latest = lines.groupBy("page_id").agg(F.max("captured_at").alias("captured_at"))
    return lines.join(latest, ["page_id", "captured_at"], "left_semi")


def drop_repeated_headers(lines: DataFrame) -> DataFrame:
    """Remove the header lines repeated inside a standings body (school
    'School', or g 'Overall' on the group-header line)."""
    return lines.filter(~F.col("school").eqNullSafe("School") & ~F.col("g").eqNullSafe("Overall"))


def standings_lines(lines: DataFrame) -> DataFrame:
    """Latest capture without repeated headers."""
    return drop_repeated_headers(latest_capture(lines))


def entrants(lines: DataFrame) -> DataFrame:
    """Tournament entrants among cleaned standings lines, with ``entity``
    (the name without the entrant tag)."""
    return lines.filter(is_entrant("school")).withColumn("entity", entrant_name("school"))


def clean_standings(lines: DataFrame) -> DataFrame:
    """Entrant lines with the named figures kept as text (rank, minutes,
    attempts and split records dropped)."""
    return (entrants(standings_lines(lines))
            .select("page_id", "row_ord", "division_id", "season", "league_id", "entity", *KEPT_STANDINGS_TEXT))


def per_game_rates(lines: DataFrame) -> DataFrame:
    """Every total of a standings line divided by games played, one decimal
    half to even (``<total>_pg``); g, wl_pct, srs and sos as numbers."""
    g = text_number("g")
    rates = [per_game(text_number(t), g).alias(f"{t}_pg") for t in TOTAL_COLUMNS]
    keep = [c for c in lines.columns if c not in TOTAL_COLUMNS and c not in ("g", "wl_pct", "srs", "sos")]
    return lines.select(*keep, g.alias("g"), text_number("wl_pct").alias("wl_pct"),
                        text_number("srs").alias("srs"), text_number("sos").alias("sos"), *rates)


def clean_advanced(adv: DataFrame) -> DataFrame:
    """Advanced lines without header lines: entity plus the thirteen figures
    as numbers."""
    return (adv.filter(~F.col("school").eqNullSafe("School"))
            .select("page_id", "row_ord", "division_id", "season", "league_id",
                    untag_name("school").alias("entity"),
                    *[text_number(c).alias(c) for c in ADVANCED_COLUMNS]))


def poll_flags(polls: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Position of every school listed on a poll page (page order, from 1)
    and ``top_25`` = 1 for the first ``top_n``. Ranked within a page, which
    lists one division's schools."""
    w = Window.partitionBy("page_id").orderBy("row_ord")
    return (polls.filter(F.col("school").isNotNull())
            .withColumn("position", F.row_number().over(w))
            .withColumn("top_25", (F.col("position") <= top_n).cast("int")))


def last_line_per_key(df: DataFrame, keys: list[str], order_col: str = "row_ord") -> DataFrame:
    """Keep the row with the highest ``order_col`` per key, as one partial
    aggregate (no window sort of a whole group)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others]))


def map_names(df: DataFrame, name_col: str, alias_rows: DataFrame, out_col: str | None = None,
              domain_col: str | None = None) -> DataFrame:
    """Whole-value, single-step name replacement through alias rows.

    ``alias_rows`` holds (domain, from_name, to_name); with ``domain_col`` the
    replacement uses the row's own domain, otherwise the alias rows must
    already be limited to one domain. Unmatched names stay as they are. The
    alias table is a fixed dimension (constant size), hence the broadcast.
    """
    out_col = out_col or name_col
    a = alias_rows.select(F.col("domain").alias("_domain"), F.col("from_name").alias("_from"), F.col("to_name").alias("_to"))
    cond = F.col(name_col) == F.col("_from")
    if domain_col is not None:
        cond = cond & (F.col(domain_col) == F.col("_domain"))
    joined = df.join(F.broadcast(a), cond, "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_to"), F.col(name_col)))
            .drop("_domain", "_from", "_to"))


def games_domain(live_season: int = LIVE_SEASON):
    """Alias domain that maps standings names to game-page names for a
    season: the live season has its own list."""
    return F.when(F.col("season") == live_season, F.lit(SEASON_TO_GAMES_CURRENT)).otherwise(F.lit(SEASON_TO_GAMES_HISTORY))


def to_game_names(df: DataFrame, alias_rows: DataFrame, name_col: str = "entity", out_col: str = "name_out",
                  live_season: int = LIVE_SEASON) -> DataFrame:
    """Standings names to game-page spelling through the season's domain."""
    with_domain = df.withColumn("_games_domain", games_domain(live_season))
    return map_names(with_domain, name_col, alias_rows, out_col=out_col, domain_col="_games_domain").drop("_games_domain")


def coach_records(coaches: DataFrame, coach_aliases: DataFrame, about: tuple[str, ...] = ("season", "league_id", "coach")) -> DataFrame:
    """One coach line per (page, school): the last in page order (a coach
    change mid-season lists the current coach last); school mapped to the
    standings spelling; blank counts read as 0. ``about`` names what else is
    kept of a line: every column is shuffled."""
    kept = ["page_id", "row_ord", "division_id", "school", *about]
    lines = coaches.select(*kept, *[blank_to_zero_int(c).alias(c) for c in COACH_COUNTS])
    return map_names(last_line_per_key(lines, ["page_id", "school"]), "school", coach_aliases).select(*kept, *COACH_COUNTS)


def season_entity_table(lines: DataFrame, adv: DataFrame, polls: DataFrame, coaches: DataFrame,
                        alias_rows: DataFrame) -> DataFrame:
    """Per division and entrant: standings figures, advanced figures, the
    top-25 poll flag and the coach record, names conformed to game spelling.

    All four sides are joined on (division_id, name) with inner joins, as
    the pages list the same schools; a name that differs between pages
    drops out. The join key has the same columns on every side, so each
    input is shuffled once and the three joins share that partitioning.
    """
    ent = entrants(standings_lines(lines))
    g = text_number("g")
    base = ent.select("division_id", F.col("entity").alias("name"), "season", "league_id",
                      F.col("g").try_cast("int").alias("g"), text_number("wl_pct").alias("wl_pct"),
                      text_number("srs").alias("srs"), text_number("sos").alias("sos"),
                      per_game(text_number("tm_pts"), g).alias("pts_pg"),
                      per_game(text_number("opp_pts"), g).alias("opp_pg"))
    a = clean_advanced(adv).select("division_id", F.col("entity").alias("name"), "ortg", "efg_pct")
    p = poll_flags(polls).select("division_id", F.col("school").alias("name"), "top_25")
    coach_aliases = alias_rows.filter(F.col("domain") == "coach_to_season")
    c = coach_records(coaches, coach_aliases, about=()).select("division_id", F.col("school").alias("name"),
                                                               "tourney_apps", "final4_apps", "titles")
    joined = (base.join(a, ["division_id", "name"]).join(p, ["division_id", "name"])
              .join(c, ["division_id", "name"]))
    return to_game_names(joined, alias_rows, name_col="name", out_col="entity")


# Every season figure of an entrant that models can use: as listed, per game,
# and from the other pages.
LISTED_FIGURES = ["g", "wl_pct", "sos"]
RATE_FIGURES = ["fg", "fg3", "ft", "orb", "trb", "ast", "stl", "blk", "tov", "pf"]
ALL_FIGURES = [*LISTED_FIGURES, "pts_diff", *(f"{c}_pg" for c in RATE_FIGURES), *ADVANCED_COLUMNS, "top_25", *COACH_COUNTS]


def all_figures(lines: DataFrame, adv: DataFrame, polls: DataFrame, coaches: DataFrame, alias_rows: DataFrame) -> DataFrame:
    """Per division and entrant, joined like ``season_entity_table``: every
    season figure as a number (``ALL_FIGURES``), and ``wl_pct``."""
    rates = per_game_rates(entrants(standings_lines(lines)))
    base = rates.select("division_id", "season", F.col("entity").alias("name"), *LISTED_FIGURES,
                        (F.col("tm_pts_pg") - F.col("opp_pts_pg")).alias("pts_diff"), *(f"{c}_pg" for c in RATE_FIGURES))
    a = clean_advanced(adv).select("division_id", F.col("entity").alias("name"), *ADVANCED_COLUMNS)
    p = poll_flags(polls).select("division_id", F.col("school").alias("name"), "top_25")
    c = coach_records(coaches, alias_rows.filter(F.col("domain") == "coach_to_season"), about=()).select(
        "division_id", F.col("school").alias("name"), *COACH_COUNTS)
    joined = base.join(a, ["division_id", "name"]).join(p, ["division_id", "name"]).join(c, ["division_id", "name"])
    return to_game_names(joined, alias_rows, name_col="name", out_col="name")
