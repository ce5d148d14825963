"""Archived seasons, which exist only as captured HTML pages: their parsed
tables, like those of later seasons, and the labelled games built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators import games as G
from bracketeer.operators import matchups as M
from bracketeer.operators import standings as S
from bracketeer.session import table_path
from bracketeer.sources import page_tables as T
from bracketeer.sources.store import input_fingerprint, materialize_if_absent
from bracketeer.sources.tables import aliases, read_table

LINE = ["page_id", "row_ord", "season", "league_id", "division_id"]
STANDINGS = ["rk", "school", "g", "wl_pct", "srs", "sos", *S.TOTAL_COLUMNS]
#: Figures that a labelled game of an archived season carries for both sides.
FIGURES = ["wl_pct", "pts_pg", "ortg", "top_25", "tourney_apps"]
GAMES = ["page_id", "game_ord", "division_id", "season", "league_id", "round", "seed_f", "seed_u", "team_f", "team_u", "underdog_upset",
         *(f"{f}_{side}" for f in FIGURES for side in "fu")]


def page_columns(kind: str) -> list:
    """Columns of a kind of page, named as in the parsed tables of later
    seasons. Ratings and coach pages name schools and coaches by their links;
    results are read by position."""
    if kind == "standings":
        return ["captured_at", *map(T.named_cell, STANDINGS)]
    if kind == "advanced":
        return [*map(T.named_cell, ["school", *S.ADVANCED_COLUMNS])]
    if kind == "ratings":
        return [T.linked_cell(0).alias("school"), T.placed_cell(1).alias("points")]
    if kind == "coaches":
        return [T.linked_cell(0).alias("coach"), T.linked_cell(1).alias("school"), *map(T.named_cell, S.COACH_COUNTS)]
    names = ["round_text", "seed_a", "team_a", "score_a", "seed_b", "team_b", "score_b"]
    return ["line", *((T.placed_cell(i).try_cast("int") if n[:2] in ("se", "sc") else T.placed_cell(i)).alias(n) for i, n in enumerate(names))]


def _fingerprint(spark: SparkSession, base_dir: str, *tables: str) -> str:
    return input_fingerprint(spark, [table_path(base_dir, t) for t in tables])


def stored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of all archived pages, parsed once and stored by kind."""
    return materialize_if_absent(spark, "archived_lines", _fingerprint(spark, base_dir, "season_pages"),
                                 lambda: T.extract_lines(read_table(spark, base_dir, "season_pages")), partition_by=["kind"])


def archived_table(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The parsed table of one kind of page, stored as a table of its own."""
    return materialize_if_absent(
        spark, f"archived_{kind}", _fingerprint(spark, base_dir, "season_pages"),
        lambda: stored_lines(spark, base_dir).where(F.col("kind") == kind).select(*LINE, *page_columns(kind)))


def archived_page_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the data table of every archived page. The lines of each
    kind of page are stored as the parsed table that later seasons have."""
    for kind in (*T.BY_ID, *T.BY_CLASS):
        archived_table(spark, base_dir, kind)
    return T.extract_cells(stored_lines(spark, base_dir))


def build_games(standings: DataFrame, advanced: DataFrame, ratings: DataFrame, coaches: DataFrame, results: DataFrame,
                alias_rows: DataFrame) -> DataFrame:
    """Labelled games from the parsed tables: one row per result line whose
    two teams are both entrants with standings, ratings and a coach."""
    entrants = S.season_entity_table(standings, advanced, ratings, coaches, alias_rows).withColumn("name", F.col("entity"))
    games = G.halve_game_text(results).withColumn("game_ord", F.col("line"))
    for side in "ab":
        games = M.attach_side(games, entrants, side, FIGURES, "inner")
    return M.orient(games, FIGURES).select(*GAMES)


def games_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled games of the archived seasons, built from their pages alone
    and stored for reuse."""
    def build() -> DataFrame:
        return build_games(*(archived_table(spark, base_dir, kind) for kind in (*T.BY_ID, *T.BY_CLASS)), aliases(spark, base_dir))

    return materialize_if_absent(spark, "archived_games", _fingerprint(spark, base_dir, "season_pages", "name_aliases"), build)
