"""Readers for the captured tables.

Each reader is a lazy parquet scan: Catalyst prunes the columns a job does
not use and pushes filters (season, round, ...) into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.session import table_path

# Tables of one captured data folder and what they hold.
TABLES = {
    "leagues": "one row per league",
    "name_aliases": "whole-name replacements by domain",
    "team_season_lines": "lines of captured season standings pages",
    "team_season_adv": "lines of captured advanced-statistics pages",
    "poll_rows": "lines of captured ratings polls",
    "coach_lines": "lines of captured coach pages",
    "tourney_games": "lines of captured tournament result pages",
    "start_slots": "start brackets of live divisions",
    "bracket_pages": "captured HTML of live brackets",
    "season_pages": "captured HTML of archived seasons",
}

# Alias domains: coach-page spelling to standings spelling, and standings
# spelling to game-page spelling for finished and for live seasons.
COACH_TO_SEASON = "coach_to_season"
SEASON_TO_GAMES_HISTORY = "season_to_games_history"
SEASON_TO_GAMES_CURRENT = "season_to_games_current"

# The season whose tournament has not been played yet.
LIVE_SEASON = 2021


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of a data folder."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(base_dir, name))


def read_seasons(spark: SparkSession, base_dir: str, name: str,
                 seasons: tuple[int, int] | None = None) -> DataFrame:
    """Scan of a per-division table, optionally limited to a season range
    (inclusive); the range is pushed into the parquet scan."""
    df = read_table(spark, base_dir, name)
    if seasons is not None:
        lo, hi = seasons
        df = df.filter(F.col("season").between(lo, hi))
    return df


def aliases(spark: SparkSession, base_dir: str, domain: str | None = None) -> DataFrame:
    """Alias rows, optionally of one domain. The alias table is a fixed
    dimension (it does not grow with the data), so joins broadcast it."""
    df = read_table(spark, base_dir, "name_aliases").select("domain", "from_name", "to_name")
    if domain is not None:
        df = df.filter(F.col("domain") == domain)
    return df
