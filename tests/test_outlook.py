"""Best picks and played-out brackets: small trees against all their possible
outcomes, and whole tables by their laws."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketeer.operators import brackets as B
from bracketeer.operators import features as X
from bracketeer.operators import linear
from bracketeer.operators.outlook import Game, Upsets, best_picks, wins
from bracketeer.plans import live, outlook

#: Four first sides, one of them the winner of a play-in.
PLAY_IN = Game(0, 3, (3, 4))
FIRST = [Game(1, 0, (0, 1)), Game(1, 1, (2, PLAY_IN))]
FINAL = Game(2, 0, tuple(FIRST))


def invented_chances(seed: int) -> np.ndarray:
    """By team and opponent, made up for the test."""
    upper = np.triu(np.random.default_rng(seed).random((5, 5)), 1)
    return upper + np.tril(1 - upper.T, -1)


def outcomes(beats: np.ndarray):
    """Every way the bracket can go: winners by game, and its chance."""
    for p, a in itertools.product((3, 4), (0, 1)):
        for b in (2, p):
            for final in (a, b):
                games = [(p, 7 - p), (a, 1 - a), (b, 2 + p - b), (final, a + b - final)]
                yield (p, a, b, final), float(np.prod([beats[g] for g in games]))


@pytest.mark.parametrize("seed", range(20))
def test_best_picks_of_all_possible(seed):
    beats = invented_chances(seed)
    every = list(outcomes(beats))
    assert sum(chance for _, chance in every) == pytest.approx(1)
    best = max(sum(chance * sum(x == y for x, y in zip(picks, result)) for result, chance in every) for picks, _ in every)
    picks, expected = best_picks([FINAL], beats)
    assert expected == pytest.approx(best) == pytest.approx(sum(chance for *_, chance in picks))
    own = {(r, slot): team for r, slot, team, _ in picks}
    order = (own[0, 3], own[1, 0], own[1, 1], own[2, 0])
    assert sum(chance * sum(x == y for x, y in zip(order, result)) for result, chance in every) == pytest.approx(best)


def test_even_games_go_to_the_team_listed_first():
    picks, expected = best_picks([FINAL], np.full((5, 5), 0.5))
    assert {(r, slot): team for r, slot, team, _ in picks} == {(2, 0): 0, (1, 0): 0, (1, 1): 2, (0, 3): 3}
    assert expected == 0.5 + 0.5 + 0.5 + 0.25


def test_played_out_often(spark):
    """Shares of wins come near the chances of all outcomes."""
    beats = invented_chances(3)
    won = wins([FINAL], np.repeat(beats[None], 40_000, 0), np.random.default_rng(1)) / 40_000
    for at, r in ((0, 0), (3, 2)):
        for team in range(5):
            assert won[team, r] == pytest.approx(sum(c for result, c in outcomes(beats) if result[at] == team), abs=0.01)


def test_chances_are_those_of_live_pairings(spark, sf_dir):
    """The features of all pairs of one bracket, with the pairings query."""
    teams = live.live_entrants(spark, sf_dir).toPandas().query("bracket_id == bracket_id.min()").sort_values("ord")
    weights = np.array([[0.3, -0.2, 1.0, 0.1, 0.05, 0.02, -0.4]])
    found = Upsets(np.zeros(6), np.ones(6), weights).chances(teams.seed.to_numpy(float), teams[B.ENTRANT_FIGURES].to_numpy(float))[0]
    number = {t: i for i, t in enumerate(teams.team)}
    pairs = live.live_pairings(spark, sf_dir).where(F.col("bracket_id") == int(teams.bracket_id.iloc[0])).fillna(0).toPandas()
    assert len(pairs) == len(teams) * (len(teams) - 1) // 2
    scores = pairs[X.MODEL_FEATURES].to_numpy(float) @ weights[0, :-1] + weights[0, -1]
    for f, u, s in zip(pairs.team_f, pairs.team_u, scores):
        assert found[number[u], number[f]] == pytest.approx(1 / (1 + np.exp(-s))) == pytest.approx(1 - found[number[f], number[u]])


def test_models_of_drawn_rows(spark):
    """A model with a draw equals one fitted on the rows of that draw alone."""
    rng = np.random.default_rng(2)
    rows = [(float(x), float(rng.random() < 1 / (1 + np.exp(-x))), 0, bytes([int(b)])) for x, b in zip(rng.normal(size=300), rng.integers(0, 256, 300))]
    df = spark.createDataFrame(rows, "x double, label double, part int, draws binary")
    both = linear.fit(df, ["x"], "logistic_regression", [linear.Model(1.0), linear.Model(1.0, draw=0)])
    own = linear.fit(df.where(F.hex("draws") >= "80"), ["x"], "logistic_regression", [linear.Model(1.0)])
    assert both[1] == pytest.approx(own[0], abs=1e-6) and abs(both[0] - both[1]).max() > 1e-3


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_best_brackets_of_a_table(spark, request, folder):
    rows = outlook.best_bracket(spark, request.getfixturevalue(folder)).toPandas()
    assert folder == "odd_dir" or len(rows)
    for _, bracket in rows.groupby("bracket_id"):
        assert len(bracket) == 67 and bracket.chance.sum() == pytest.approx(bracket.expected.iloc[0])
        picks = {(r, s): p for r, s, p in zip(bracket["round"], bracket.slot, bracket.pick)}
        assert all(p in (picks[r - 1, 2 * s], picks[r - 1, 2 * s + 1]) for (r, s), p in picks.items() if r > 1)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_simulated_brackets_of_a_table(spark, request, folder):
    rows = outlook.bracket_simulation(spark, request.getfixturevalue(folder)).toPandas()
    assert folder == "odd_dir" or len(rows)
    assert not rows.duplicated(["bracket_id", "team"]).any() and (rows.runs == 100).all()
    for r in range(1, 7):
        assert (rows.groupby("bracket_id")[f"won_{r}"].sum() == 100 * 2 ** (6 - r)).all()
        assert r == 1 or folder == "odd_dir" or (rows[f"won_{r}"] <= rows[f"won_{r - 1}"]).all()
    assert (rows.groupby("bracket_id").won_0.sum() == 400).all() or folder == "odd_dir"
