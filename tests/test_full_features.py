"""The complete feature set on a whole table, and its nulls on rows made up
for the test."""

from __future__ import annotations

import numpy as np

from bracketeer.operators.standings import ALL_FIGURES, all_figures
from bracketeer.plans import full_features as W
from bracketeer.plans.features import standardized_features
from bracketeer.sources.tables import aliases, read_table


def test_features_of_all_games(spark, sf_dir):
    table = W.full_feature_table(spark, sf_dir)
    assert table.columns == ["division_id", "game_ord", "side", "underdog_upset", *W.FEATURES]
    rows = table.toPandas()
    assert set(rows.side) == {"train", "test", "live"} and rows[rows.side == "live"].underdog_upset.isna().all()
    train = rows[rows.side == "train"]
    for f in W.FEATURES:
        known = train[f].dropna()
        assert known.empty or abs(known.mean()) < 1e-9 and (abs(known.std(ddof=0) - 1) < 1e-9 or known.std(ddof=0) == 0)
    # What the model's own features share with these moves together.
    both = train.merge(standardized_features(spark, sf_dir).toPandas(), on=["division_id", "game_ord"], suffixes=("", "_model"))
    for f in ("seed_f", "wl_pct_rel", "sos_rel"):
        if both[f].notna().all():
            assert np.corrcoef(both[f], both[f"{f}_model"])[0, 1] > 1 - 1e-9


def test_little_is_moved_besides_the_figures(spark, sf_dir):
    """Coaches' names stay in their table, and games are read from a compact one."""
    tables = (read_table(spark, sf_dir, t) for t in W.INPUTS[:4])
    plan = all_figures(*tables, aliases(spark, sf_dir))._jdf.queryExecution().sparkPlan().toString()
    assert "tourney_apps#" in plan and "coach#" not in plan
    assert any("/full_feature_games/" in f for f in W.full_feature_table(spark, sf_dir).inputFiles())


def made_up(spark, side: str, rows: list[dict]):
    names = ["division_id long", "game_ord int", "season int", "side string", "underdog_upset int", "seed_f int", "seed_u int",
             *(f"{x} double" for x in W.SIDES)]
    values = [[1, i, r.get("season", 2000), side, 0, 1 + i, 9, *(r.get(x, float(i)) for x in W.SIDES)] for i, r in enumerate(rows)]
    return spark.createDataFrame(values, ", ".join(names))


def test_statistics_come_from_compiled_aggregations(spark, monkeypatch):
    """A mean and a deviation take five fields of those that Spark compiles at once."""
    found, fit = [], W.X.fit_standardizer
    monkeypatch.setattr(W.X, "fit_standardizer", lambda train, features: found.append(features) or fit(train, features))
    state = W.fit(made_up(spark, "train", [{}, {"pf_pg_f": None}, {"season": 2001}]))
    assert [f for part in found for f in part] == W.FEATURES == [r.feature for r in state.collect()]
    assert 5 * max(map(len, found)) < int(spark.conf.get("spark.sql.codegen.maxFields"))


def test_gaps_drop_a_figure_for_live_games_too(spark):
    historic = made_up(spark, "train", [{"pace_u": None}, {"tov_pg_f": None}, {"season": 2001, "tov_pct_u": None}, {"pf_pg_f": None}])
    state = W.fit(historic)
    assert [r.feature for r in state.where("dropped").collect()] == ["pace_rel"]
    live = W.prepared(made_up(spark, "live", [{"ortg_f": None}, {}]), state).orderBy("game_ord").collect()
    assert [r.pace_rel for r in live] == [None, None] and [r.ortg_rel is None for r in live] == [True, False]
    done = W.filled(historic).orderBy("game_ord").collect()
    # Games 0, 1 and 3 are of one season: turnovers of 0 and 3 fill the gap.
    assert done[1].tov_pg_f == 1.5 and done[2].tov_pct_u is None and done[3].pf_pg_f == 1.0
    assert len(ALL_FIGURES) == 32
