"""Past brackets played again: by hand, and on a whole table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from bracketeer.operators.replay import AT_ONCE, Game, Side, favourite_first, model_rule, opened, played
from bracketeer.plans import replay
from bracketeer.plans.features import relative_games


def test_a_small_bracket_by_hand():
    """Two first games; d came through a play-in, which e wins as the later
    side of two equal seeds."""
    a, b, c, d, e = (Side(s, t) for s, t in ((1, "a"), (8, "b"), (4, "c"), (5, "d"), (5, "e")))
    games = list(played([Game(a, b), Game(c, d)], [Game(d, e)], {}, favourite_first))
    assert games == [(0, 0, (d, e), e), (1, 0, (a, b), a), (1, 1, (c, e), c), (2, 0, (a, c), a)]
    figures = {"d": {"wl_pct": 0.6}, "e": {"wl_pct": 0.5}}
    assert next(played([], [Game(d, e)], figures, favourite_first))[3] == d
    always_upset = model_rule([0.0] * 6 + [1.0])
    assert [w.team for *_, w in played([Game(a, b), Game(c, d)], [], {}, always_upset)] == ["b", "d", "b"]


def test_few_brackets_are_opened_at_a_time():
    sizes = [len(rows) for rows in opened(iter([pa.RecordBatch.from_pydict({"page_id": range(n)}) for n in (2 * AT_ONCE + 1, 0, 3)]))]
    assert sizes == [AT_ONCE, AT_ONCE, 1, 3]


def test_a_season_does_not_shape_its_own_model(spark, sf_dir):
    games = relative_games(spark, sf_dir)
    season = games.groupBy("season").count().orderBy(F.desc("count"), "season").first()["season"]
    turned = games.withColumn("underdog_upset", F.when(F.col("season") == season, 1 - F.col("underdog_upset")).otherwise(F.col("underdog_upset")))
    before, after = (replay.season_models(g, [season, 1]) for g in (games, turned))
    assert max(abs(x - y) for x, y in zip(before[season], after[season])) < 1e-6
    assert max(abs(x - y) for x, y in zip(before[1], after[1])) > 1e-3


def test_backtest_of_whole_brackets(spark, sf_dir):
    rows = replay.bracket_backtest(spark, sf_dir).toPandas()
    assert not rows.duplicated(["page_id", "round"]).any() and (rows[["favorite_hits", "model_hits"]].max(axis=1) <= rows.games).all()
    assert (rows[rows["round"] > 0].games == 2 ** (6 - rows[rows["round"] > 0]["round"])).all()
    first = rows[rows["round"] == 1]
    assert first.favorite_hits.sum() > 0.5 * first.decided.sum()


def test_forecast_from_later_rounds(spark, sf_dir):
    rows = replay.bracket_from_round(spark, sf_dir).toPandas()
    sizes = rows.groupby(["page_id", "start_round"]).size().reset_index(name="n")
    assert (sizes.n == 2 ** (7 - sizes.start_round) - 1).all()
    assert ((rows.winner == rows.team_a) | (rows.winner == rows.team_b)).all()
