"""What may happen in live brackets, by the chance of every possible game:
picks that can be expected to hold the most right ones, and how often each
team gets how far when brackets are played out many times.

A bracket is a row with its slots and entrants. It holds at most 68 teams, so
one Python call works out its whole tree; brackets are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bracketeer.functions.rounds import FINAL_ROUND
from bracketeer.operators.brackets import ENTRANT_FIGURES

#: First-round games of a bracket.
FIRST_GAMES = 2 ** (FINAL_ROUND - 1)
#: Expected numbers of right picks that differ by less are equal.
EQUAL = 1e-9

PICKS = "bracket_id long, round int, slot int, pick string, chance double, expected double"
WINS = "bracket_id long, team string, seed int, runs int, " + ", ".join(f"won_{r} int" for r in range(FINAL_ROUND + 1))


class Upsets(NamedTuple):
    """Linear models of upsets (rows of ``weights``, intercept last) on features
    that are centred and scaled; a missing feature counts as the mean."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def chances(self, seeds: np.ndarray, figures: np.ndarray) -> np.ndarray:
        """By model, team and opponent: the chance that the team wins. The
        lower seed is the favourite; of equal seeds the one with the higher
        win-loss percentage (first figure), or else the one listed later."""
        a, b = np.triu_indices(len(seeds), 1)
        first = (seeds[a] < seeds[b]) | ((seeds[a] == seeds[b]) & (figures[a, 0] > figures[b, 0]))
        favourite, underdog = np.where(first, a, b), np.where(first, b, a)
        features = np.column_stack([seeds[favourite], seeds[underdog], figures[underdog] - figures[favourite]])
        scaled = np.nan_to_num((features - self.centre) / self.scale)
        upset = 1 / (1 + np.exp(-np.clip(self.weights[:, :-1] @ scaled.T + self.weights[:, -1:], -500, 500)))
        out = np.full((len(self.weights), len(seeds), len(seeds)), 0.5)
        out[:, underdog, favourite], out[:, favourite, underdog] = upset, 1 - upset
        return out


class Game(NamedTuple):
    """A game between two sides, each a team (its number) or the winner of an
    earlier game."""

    round: int
    slot: int
    sides: tuple[int | Game, int | Game]


def tree(slots: list[dict], number: dict[str, int]) -> list[Game] | None:
    """The final, and play-ins that lead nowhere. None for a bracket without
    all first-round slots, or with a hole that no play-in fills."""
    play_ins, first = ({s["slot"]: s for s in reversed(slots) if s["round"] == r} for r in (0, 1))
    if sorted(first) != list(range(FIRST_GAMES)) or any(s["team"] is None for s in slots):
        return None
    fills, loose = {}, []
    for slot, s in sorted(play_ins.items()):
        if s["team_b"] is None:
            return None
        game = Game(0, slot, (number[s["team"]], number[s["team_b"]]))
        target = first.get(s["target_slot"])
        if target and target["team_b"] is None and target["slot"] not in fills:
            fills[target["slot"]] = game
        else:
            loose.append(game)
    games = []
    for slot, s in sorted(first.items()):
        other = fills.get(slot) if s["team_b"] is None else number[s["team_b"]]
        if other is None:
            return None
        games.append(Game(1, slot, (number[s["team"]], other)))
    while len(games) > 1:
        games = [Game(games[0].round + 1, i, pair) for i, pair in enumerate(zip(games[::2], games[1::2]))]
    return games + loose


class Outlook(NamedTuple):
    """For each team, the chance that it comes out of a part of the tree, and
    the most right picks to be expected there if it is picked to do so."""

    chance: np.ndarray
    right: np.ndarray


def best_picks(games: list[Game], beats: np.ndarray) -> tuple[list[tuple[int, int, int, float]], float]:
    """(round, slot, team, chance) of every game in the bracket that can be
    expected to hold the most right picks, and that number. Of equally good
    teams the one listed first is picked, from the final down."""
    seen: dict[int | Game, Outlook] = {}

    def look(side: int | Game) -> Outlook:
        if side not in seen:
            if isinstance(side, int):
                own = np.arange(len(beats)) == side
                seen[side] = Outlook(own.astype(float), np.where(own, 0.0, -np.inf))
            else:
                a, b = map(look, side.sides)
                chance = a.chance * (beats @ b.chance) + b.chance * (beats @ a.chance)
                seen[side] = Outlook(chance, chance + np.maximum(a.right + b.right.max(), b.right + a.right.max()))
        return seen[side]

    def picks(game: int | Game, team: int | None = None) -> Iterator[tuple[int, int, int, float]]:
        if isinstance(game, int):
            return
        chance, right = look(game)
        if team is None:
            team = int(np.argmax(right >= right.max() - EQUAL))
        yield game.round, game.slot, team, float(chance[team])
        for side in game.sides:
            yield from picks(side, team if look(side).right[team] > -np.inf else None)

    return [p for g in games for p in picks(g)], float(sum(look(g).right.max() for g in games))


def wins(games: list[Game], beats: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """By team and round: games won when the bracket is played out once with
    each model's chances."""
    runs = np.arange(len(beats))
    won = np.zeros((beats.shape[1], FINAL_ROUND + 1), int)

    def play(side: int | Game) -> np.ndarray:
        if isinstance(side, int):
            return np.full(len(runs), side)
        a, b = map(play, side.sides)
        winner = np.where(rng.random(len(runs)) < beats[runs, a, b], a, b)
        np.add.at(won, (winner, side.round), 1)
        return winner

    for game in games:
        play(game)
    return won


def bracket_rows(slots: DataFrame, entrants: DataFrame) -> DataFrame:
    """One row per bracket: its slots by slot_id, and its entrants with their
    figures in the order of their first appearance."""
    slot = F.struct("slot_id", "round", "slot", "target_slot", "team", "team_b")
    team = F.struct("ord", "team", "seed", *(F.col(f).cast("double").alias(f) for f in ENTRANT_FIGURES))
    return (slots.groupBy("bracket_id").agg(F.sort_array(F.collect_list(slot)).alias("slots"))
            .join(entrants.groupBy("bracket_id").agg(F.sort_array(F.collect_list(team)).alias("teams")), "bracket_id"))


def worked_out(rows: DataFrame, upsets: Upsets, schema: str,
               work: Callable[[dict, list[Game], np.ndarray], list[tuple]]) -> DataFrame:
    """The rows that ``work`` returns for each complete bracket, its games and
    the chances of its teams."""
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = to_arrow_schema(fields)
        for batch in batches:
            out = []
            for bracket in batch.to_pylist():
                teams = bracket["teams"]
                games = tree(bracket["slots"], {t["team"]: i for i, t in enumerate(teams)})
                if games:
                    figures = np.array([[t[f] for f in ENTRANT_FIGURES] for t in teams], float)
                    out += work(bracket, games, upsets.chances(np.array([t["seed"] for t in teams], float), figures))
            yield pa.RecordBatch.from_pylist([dict(zip(names.names, r)) for r in out], names)

    return rows.mapInArrow(run, fields)


def best_brackets(rows: DataFrame, upsets: Upsets) -> DataFrame:
    """``best_picks`` of every bracket by one model (``PICKS``). Brackets that
    list a team twice are left out: its chances could not be told apart."""
    def work(bracket: dict, games: list[Game], beats: np.ndarray) -> list[tuple]:
        sides = [s[side] for s in bracket["slots"] for side in ("team", "team_b") if s[side] is not None]
        if len(sides) > len(bracket["teams"]):
            return []
        picks, expected = best_picks(games, beats[0])
        return [(bracket["bracket_id"], r, slot, bracket["teams"][t]["team"], chance, expected) for r, slot, t, chance in picks]

    return worked_out(rows, upsets, PICKS, work)


def simulated(rows: DataFrame, upsets: Upsets) -> DataFrame:
    """Every bracket played out once by each model (``WINS``). Random numbers
    start from bracket_id, so that reruns agree."""
    def work(bracket: dict, games: list[Game], beats: np.ndarray) -> list[tuple]:
        won = wins(games, beats, np.random.default_rng(abs(bracket["bracket_id"])))
        return [(bracket["bracket_id"], t["team"], t["seed"], len(beats), *map(int, w)) for t, w in zip(bracket["teams"], won)]

    return worked_out(rows, upsets, WINS, work)
