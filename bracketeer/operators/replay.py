"""Past brackets played again by a rule or a fitted model.

A bracket is a row: the games of the round it starts from, its play-ins, and
the season figures of its teams. It holds 67 games at most, so one Python call
plays it to the final; brackets are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.functions.rounds import FINAL_ROUND
from bracketeer.operators.brackets import ENTRANT_FIGURES

FORECAST = ("page_id long, season int, start_round int, method string, round int, game int, seed_a int, team_a string, seed_b int, "
            "team_b string, winner string")
FIELDS = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]) for name, kind in map(str.split, FORECAST.split(", "))])
#: Brackets opened at a time by a task.
AT_ONCE = 16


class Side(NamedTuple):
    seed: int
    team: str


class Game(NamedTuple):
    a: Side
    b: Side


#: Says for a game, by the figures of its teams, whether the first side wins.
Rule = Callable[[Game, dict[str, dict]], bool]


def favourite_first(game: Game, figures: dict[str, dict]) -> bool:
    """The lower seed wins; on equal seeds the higher win-loss percentage,
    and if that doesn't decide, the second side."""
    if game.a.seed != game.b.seed:
        return game.a.seed < game.b.seed
    a, b = (figures.get(s.team, {}).get("wl_pct") for s in game)
    return a is not None and b is not None and a > b


def features(game: Game, figures: dict[str, dict]) -> tuple[list[float], bool]:
    """Both seeds and underdog-minus-favourite figures (0 where one is
    missing), and whether the first side is the favourite."""
    first = favourite_first(game, figures)
    fav, dog = game if first else game[::-1]
    pairs = [(figures.get(dog.team, {}).get(x), figures.get(fav.team, {}).get(x)) for x in ENTRANT_FIGURES]
    return [fav.seed, dog.seed, *(0.0 if None in p else p[0] - p[1] for p in pairs)], first


def model_rule(weights: list[float]) -> Rule:
    """The rule of a linear model of upsets (the last weight stands alone)."""
    def first_wins(game: Game, figures: dict[str, dict]) -> bool:
        values, first = features(game, figures)
        upset = sum(w * v for w, v in zip(weights, values)) + weights[-1] > 0
        return first != upset

    return first_wins


def played(games: list[Game], play_ins: list[Game], figures: dict[str, dict], rule: Rule) -> Iterator[tuple[int, int, Game, Side]]:
    """Every game to the final: rounds after the first one (0 for play-ins,
    1 for ``games``), place in the round, game and winner. A team that played
    a play-in is replaced by that play-in's winner."""
    def winner(game: Game) -> Side:
        return game.a if rule(game, figures) else game.b

    through: dict[str, Side] = {}
    for i, game in enumerate(play_ins):
        won = winner(game)
        for side in game:
            through.setdefault(side.team, won)
        yield 0, i, game, won
    games, number = [Game(*(through.get(s.team, s) for s in g)) for g in games], 1
    while games:
        winners = [winner(g) for g in games]
        yield from ((number, i, g, w) for i, (g, w) in enumerate(zip(games, winners)))
        games, number = [Game(*pair) for pair in zip(winners[::2], winners[1::2])], number + 1


def brackets(games: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per page: its games by round, in page order, and the figures of
    the teams of its division. ``figures`` has one row per entrant; of several
    rows with one name the least counts."""
    game = F.struct("row_ord", "seed_a", "team_a", "seed_b", "team_b")
    rounds = (games.where("round is not null").groupBy("page_id", "division_id", "season", "round").agg(F.sort_array(F.collect_list(game)).alias("games"))
              .groupBy("page_id", "division_id", "season").agg(F.map_from_entries(F.collect_list(F.struct("round", "games"))).alias("rounds")))
    team = F.struct(F.col("name").alias("team"), *ENTRANT_FIGURES)
    teams = figures.groupBy("division_id").agg(F.sort_array(F.collect_list(team), asc=False).alias("teams"))
    return rounds.join(teams, "division_id", "left").select("page_id", "season", "rounds", "teams")


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Rows of all batches, few at a time: the figures of hundreds of teams
    come with a bracket."""
    return (batch.slice(i, AT_ONCE).to_pandas() for batch in batches for i in range(0, batch.num_rows, AT_ONCE))


def forecasts(rows: DataFrame, start_round: int, weights: dict[int, list[float]]) -> DataFrame:
    """Brackets that have all games of ``start_round``, played from there on
    by the favourite rule and by the model of their season (``FORECAST``)."""
    size = 2 ** (FINAL_ROUND - start_round)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few in opened(batches):
            out = []
            for page_id, season, start, first, teams in few.itertuples(index=False, name=None):
                figures = {t["team"]: t for t in (teams if teams is not None else ())}
                play_ins, games = ([Game(Side(g["seed_a"], g["team_a"]), Side(g["seed_b"], g["team_b"])) for g in (x if x is not None else ())]
                                   for x in (start, first))
                for method, rule in (("favorite", favourite_first), ("model", model_rule(weights[season]))):
                    out += [(page_id, season, start_round, method, number and number + start_round - 1, i, *g.a, *g.b, w.team)
                            for number, i, g, w in played(games, play_ins, figures, rule)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], field.type) for i, field in enumerate(FIELDS)], schema=FIELDS)

    play_ins = F.try_element_at("rounds", F.lit(0)) if start_round == 1 else F.lit(None).cast(rows.schema["rounds"].dataType.valueType)
    return (rows.select("page_id", "season", play_ins.alias("play_ins"), F.try_element_at("rounds", F.lit(start_round)).alias("first"), "teams")
            .where(F.size("first") == size).mapInArrow(run, FORECAST))


def hits(forecast: DataFrame, winners: DataFrame) -> DataFrame:
    """Per page and round: games forecast, recorded games with a winner, and
    forecast winners that won a recorded game of the round, by method."""
    won = winners.where("winner is not null").groupBy("page_id", "round", "winner").agg(F.count("*").alias("won"))
    right = forecast.join(won, ["page_id", "round", "winner"], "left")
    decided = won.groupBy("page_id", "round").agg(F.sum("won").alias("decided"))
    counts = right.groupBy("page_id", "round", "season").agg(
        F.count_if(F.col("method") == "favorite").alias("games"),
        *(F.count_if((F.col("method") == m) & F.col("won").isNotNull()).alias(f"{m}_hits") for m in ("favorite", "model")))
    return counts.join(decided, ["page_id", "round"], "left").select(
        "page_id", "round", "season", *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("games", "decided", "favorite_hits", "model_hits")))
