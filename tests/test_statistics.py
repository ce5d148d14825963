"""Expected values worked out by hand for names, scaling and base rates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bracketeer.operators import features, profile, standings


def test_names_are_replaced_once(spark):
    names = spark.createDataFrame([("a",), ("b",), ("z",)], "name string")
    aliases = spark.createDataFrame([("d", "a", "b"), ("d", "b", "c")], "domain string, from_name string, to_name string")
    found = standings.map_names(names, "name", aliases, "mapped").collect()
    assert {r.name: r.mapped for r in found} == {"a": "b", "b": "c", "z": "z"}


def test_scaler(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "x double, same double")
    stats = features.fit_standardizer(rows, ["x", "same"])
    assert math.isclose(stats["x"][0], 7 / 3) and math.isclose(stats["x"][1], math.sqrt(14 / 9))
    assert {r.same for r in features.standardize(rows, stats).collect()} == {0.0}


def test_rolling_mean_needs_two_values(spark):
    rows = [(1, s, v) for s, v in enumerate([1.0, 2.0, 3.0, 4.0])] + [(2, s, v) for s, v in enumerate([1.0, None, 3.0, 4.0])]
    found = profile.rolling_mean_2(spark.createDataFrame(rows, "series int, season int, rate double"), "series", "season", "rate", "mean")
    assert [r["mean"] for r in found.orderBy("series", "season").collect()] == [None, 1.5, 2.5, 3.5, None, None, None, 3.5]


def test_base_rate_leaves_out_seasons_of_upsets_only(spark):
    rows = [(1, 2000, 1, 1), (1, 2000, 1, 1), (1, 2001, 1, 0), (1, 2001, 1, 1), (1, 2001, 1, 0), (1, 2001, None, 0)]
    games = spark.createDataFrame(rows, "league_id int, season int, round int, underdog_upset int")
    assert [(r.season, r.games, r.rate) for r in profile.favorite_base_rate(games).collect()] == [(2001, 3, 0.667)]


def test_correlations(spark):
    """Pairs with a null are left out; without rows, or with one, nothing is known."""
    columns = ["x", "y", "z"]

    def found(rows):
        made = features.correlation_matrix(spark.createDataFrame(rows, "x double, y int, z double"), columns)
        return made, {(r.a, r.b): r.r for r in made.collect()}

    made, known = found([(1.0, 1, 2.0), (2.0, 3, None), (3.0, 2, 1.0), (None, 9, 4.0)])
    assert [known[c, c] for c in columns] == [1.0] * 3
    for a, b, r in (("x", "y", 0.5), ("x", "z", -1.0), ("y", "z", 12 / math.sqrt(38 * 14 / 3))):
        assert known[a, b] == known[b, a] and math.isclose(known[a, b], r)
    for rows in ([], [(1.0, 1, 2.0)]):
        assert found(rows)[1] == {(a, b): None for a in columns for b in columns}


def test_correlations_of_many_columns_are_compiled(spark):
    columns = [f"c{j}" for j in range(7)]
    made = features.correlation_matrix(spark.range(20).select(*((F.hash("id", F.lit(j)) % 97).alias(c) for j, c in enumerate(columns))), columns)
    assert len(made.collect()) == 49
    plan = made._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    sums = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert sums and all("*(" in line for line in sums)
