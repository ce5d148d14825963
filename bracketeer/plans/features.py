"""Queries that turn the labelled game table into model features and
profile them: differentials, relative figures, null profile, imputation,
split, folds, standardisation, correlations, histograms and per-class
statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators import features as X
from bracketeer.operators.matchups import LABELLED_COLUMNS, SPARSE_COLUMNS
from bracketeer.plans.labelled import GAMES_SQL_CTE, LABELLED_INPUTS, stored_labelled_games
from bracketeer.session import table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent

TOV_COLUMNS = ["tov_pg_f", "tov_pg_u"]
PF_COLUMNS = ["pf_pg_f", "pf_pg_u"]
# Columns of the labelled table that describe a game rather than identify it.
FEATURE_COLUMNS = [c for c in LABELLED_COLUMNS + SPARSE_COLUMNS
                   if c not in ("division_id", "game_ord", "season", "league_id", "team_f", "team_u", "underdog_upset")]


def relative_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled games with point differentials, relative figures and side."""
    return X.with_side(X.relative_features(X.point_differential(stored_labelled_games(spark, base_dir))))


def fitted_statistics(spark: SparkSession, base_dir: str) -> dict:
    """Standardisation statistics fitted on the training side."""
    train = relative_games(spark, base_dir).filter(F.col("side") == "train")
    return X.fit_standardizer(train)


def standardized_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled game with the model features standardised by the
    training statistics (side kept)."""
    return X.standardize(relative_games(spark, base_dir), fitted_statistics(spark, base_dir))


def point_differential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per game minus points allowed per game, both sides."""
    return X.point_differential(stored_labelled_games(spark, base_dir)).select(
        "division_id", "game_ord", "pts_diff_f", "pts_diff_u")


def relative_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Underdog-minus-favourite figures per labelled game; seeds absolute."""
    return relative_games(spark, base_dir).select(
        "division_id", "game_ord", "round", "seed_f", "seed_u", "wl_pct_rel", "srs_rel", "sos_rel",
        "pts_diff_rel", "underdog_upset")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the labelled table (with turnover and foul
    rates), most first."""
    return X.null_counts(stored_labelled_games(spark, base_dir))


def rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled games missing a per-game turnover or foul figure."""
    g = stored_labelled_games(spark, base_dir)
    return g.filter(X.any_null(SPARSE_COLUMNS)).select("division_id", "game_ord", "season", *SPARSE_COLUMNS)


def season_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season mean of the per-game figures over labelled games."""
    cols = SPARSE_COLUMNS + ["pts_pg_f", "pts_pg_u"]
    return stored_labelled_games(spark, base_dir).groupBy("season").agg(*[F.avg(c).alias(c) for c in cols])


def impute_games(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled games with missing turnover rates filled by the season mean
    and missing foul rates by the overall mean (one decimal), and without
    the other feature columns that hold nulls. Returns the table and the
    list of dropped columns, which is also stored for reuse on live data."""
    g = stored_labelled_games(spark, base_dir)
    fills = X.fit_imputer(g, TOV_COLUMNS, PF_COLUMNS)
    imputed = X.apply_imputer(g, fills, TOV_COLUMNS + PF_COLUMNS)
    profile = X.null_counts(g, FEATURE_COLUMNS).collect()
    dropped = sorted(r["column_name"] for r in profile if r["column_name"] not in TOV_COLUMNS + PF_COLUMNS)
    fp = input_fingerprint(spark, [table_path(base_dir, t) for t in LABELLED_INPUTS])
    materialize_if_absent(spark, "dropped_null_columns", fp,
                          lambda: spark.createDataFrame([(c,) for c in dropped], "column_name string"))
    return imputed.drop(*dropped), dropped


def imputed_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover and foul rates of every labelled game after imputation."""
    imputed, _ = impute_games(spark, base_dir)
    return imputed.select("division_id", "game_ord", *TOV_COLUMNS, *PF_COLUMNS)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training or test side of every labelled game (about one fifth test)."""
    return relative_games(spark, base_dir).select("division_id", "game_ord", "side")


def fold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validation fold (0-3) of every training game, balanced within
    each label class."""
    train = relative_games(spark, base_dir).filter(F.col("side") == "train")
    return X.assign_folds(train).select("division_id", "game_ord", "underdog_upset", "fold")


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population standard deviation and scale of each model feature
    over the training games, sorted by feature name."""
    return X.statistics_frame(spark, fitted_statistics(spark, base_dir))


def standardized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features of every labelled game, standardised with the
    training statistics."""
    return standardized_games(spark, base_dir).select(
        "division_id", "game_ord", "side", *X.MODEL_FEATURES, "underdog_upset")


def _train_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.complete_rows(standardized_games(spark, base_dir).filter(F.col("side") == "train"))


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """|Pearson r| of each model feature with the upset label over complete
    training games, weakest first."""
    return X.target_correlation(_train_complete(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between every pair of model features and the label."""
    return X.correlation_matrix(_train_complete(spark, base_dir), X.MODEL_FEATURES + [X.LABEL])


def feature_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of each model feature, overall and per season."""
    return X.histogram(relative_games(spark, base_dir), X.MODEL_FEATURES)


def naive_bayes_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior and per-feature mean and variance of each label class over
    complete, standardised training games."""
    return X.class_statistics(_train_complete(spark, base_dir))


# Relative features with split side in SQL, and the training statistics.
_RELATIVE_CTE = """,
rel AS (SELECT division_id, game_ord, season, round, seed_f, seed_u, underdog_upset,
          wl_pct_u - wl_pct_f AS wl_pct_rel, srs_u - srs_f AS srs_rel, sos_u - sos_f AS sos_rel,
          (pts_pg_u - opp_pg_u) - (pts_pg_f - opp_pg_f) AS pts_diff_rel,
          CASE WHEN substr(md5('42|' || division_id || '|' || game_ord), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS side
        FROM labelled),
st AS (SELECT """ + ", ".join(
    f"avg({f}) AS m_{f}, CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
    for f in X.MODEL_FEATURES) + """ FROM rel WHERE side = 'train'),
std AS (SELECT division_id, game_ord, side, """ + ", ".join(
    f"({f} - m_{f}) / s_{f} AS {f}" for f in X.MODEL_FEATURES) + """, underdog_upset FROM rel, st),
tc AS (SELECT * FROM std WHERE side = 'train' AND underdog_upset IS NOT NULL AND """ + " AND ".join(
    f"{f} IS NOT NULL" for f in X.MODEL_FEATURES) + ")\n"

FEATURES_SQL_CTE = GAMES_SQL_CTE + _RELATIVE_CTE

POINT_DIFFERENTIAL_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT division_id, game_ord, pts_pg_f - opp_pg_f AS pts_diff_f, pts_pg_u - opp_pg_u AS pts_diff_u FROM labelled"""

RELATIVE_FEATURES_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT division_id, game_ord, round, seed_f, seed_u, wl_pct_rel, srs_rel, sos_rel, pts_diff_rel, underdog_upset FROM rel"""

NULL_PROFILE_SQL = "WITH " + GAMES_SQL_CTE + ",\nnc AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM labelled"
    for c in LABELLED_COLUMNS + SPARSE_COLUMNS) + """)
SELECT * FROM nc WHERE null_count > 0 ORDER BY null_count DESC, column_name"""

ROWS_WITH_NULLS_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT division_id, game_ord, season, tov_pg_f, tov_pg_u, pf_pg_f, pf_pg_u FROM labelled
WHERE tov_pg_f IS NULL OR tov_pg_u IS NULL OR pf_pg_f IS NULL OR pf_pg_u IS NULL"""

SEASON_MEANS_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT season, avg(tov_pg_f) AS tov_pg_f, avg(tov_pg_u) AS tov_pg_u, avg(pf_pg_f) AS pf_pg_f, avg(pf_pg_u) AS pf_pg_u,
       avg(pts_pg_f) AS pts_pg_f, avg(pts_pg_u) AS pts_pg_u FROM labelled GROUP BY season"""

IMPUTED_GAMES_SQL = "WITH " + GAMES_SQL_CTE + """,
sm AS (SELECT season, round_even(avg(tov_pg_f) * 10, 0) / 10 AS ft, round_even(avg(tov_pg_u) * 10, 0) / 10 AS fu
       FROM labelled GROUP BY season),
om AS (SELECT round_even(avg(pf_pg_f) * 10, 0) / 10 AS pf_f, round_even(avg(pf_pg_u) * 10, 0) / 10 AS pf_u FROM labelled)
SELECT l.division_id, l.game_ord, coalesce(l.tov_pg_f, sm.ft) AS tov_pg_f, coalesce(l.tov_pg_u, sm.fu) AS tov_pg_u,
       coalesce(l.pf_pg_f, om.pf_f) AS pf_pg_f, coalesce(l.pf_pg_u, om.pf_u) AS pf_pg_u
FROM labelled l JOIN sm ON sm.season = l.season, om"""

TRAIN_TEST_SPLIT_SQL = "WITH " + FEATURES_SQL_CTE + "SELECT division_id, game_ord, side FROM rel"

FOLD_ASSIGN_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT division_id, game_ord, underdog_upset,
  CAST(ntile(4) OVER (PARTITION BY underdog_upset ORDER BY md5('42|' || division_id || '|' || game_ord),
                      division_id, game_ord) - 1 AS INTEGER) AS fold
FROM rel WHERE side = 'train'"""

FEATURE_STATISTICS_SQL = "WITH " + FEATURES_SQL_CTE + ",\nfs AS (" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std_pop, "
    f"CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1 ELSE stddev_pop({f}) END AS scale FROM rel WHERE side = 'train'"
    for f in X.MODEL_FEATURES) + ")\nSELECT * FROM fs ORDER BY feature"

STANDARDIZED_FEATURES_SQL = "WITH " + FEATURES_SQL_CTE + "SELECT * FROM std"

TARGET_CORRELATION_SQL = "WITH " + FEATURES_SQL_CTE + ",\ntcr AS (" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN var_pop({f}) = 0 OR var_pop(underdog_upset) = 0 THEN NULL "
    f"ELSE abs(corr({f}, underdog_upset)) END AS abs_corr FROM tc" for f in X.MODEL_FEATURES) + """)
SELECT * FROM tcr ORDER BY abs_corr NULLS LAST, feature"""

_MATRIX_COLS = X.MODEL_FEATURES + ["underdog_upset"]
CORRELATION_MATRIX_SQL = "WITH " + FEATURES_SQL_CTE + ",\ncm AS (" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, " + (
        f"CASE WHEN var_pop({a}) = 0 THEN NULL ELSE 1.0 END" if a == b else
        f"CASE WHEN var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END") + " AS r FROM tc"
    for a in _MATRIX_COLS for b in _MATRIX_COLS) + ")\nSELECT * FROM cm"

FEATURE_HISTOGRAM_SQL = "WITH " + FEATURES_SQL_CTE + ",\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, season, CAST({f} AS DOUBLE) AS x FROM rel WHERE {f} IS NOT NULL" for f in X.MODEL_FEATURES) + """),
scoped AS (SELECT feature, season, x FROM long UNION ALL SELECT feature, NULL, x FROM long),
rg AS (SELECT feature, season, min(x) AS lo0, max(x) AS hi FROM scoped GROUP BY feature, season),
rg2 AS (SELECT feature, season, CASE WHEN lo0 = hi THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi THEN 0.1 ELSE (hi - lo0) / 10 END AS width FROM rg),
b AS (SELECT s.feature, s.season, r.lo, r.width, CAST(least(floor((s.x - r.lo) / r.width), 9) AS INTEGER) AS bin
      FROM scoped s JOIN rg2 r ON r.feature = s.feature AND r.season IS NOT DISTINCT FROM s.season)
SELECT feature, season, bin, lo + bin * width AS bin_lo, lo + (bin + 1) * width AS bin_hi, count(*) AS n
FROM b GROUP BY feature, season, bin, lo, width"""

NAIVE_BAYES_STATS_SQL = "WITH " + FEATURES_SQL_CTE + ",\nnb AS (" + "\nUNION ALL ".join(
    f"SELECT underdog_upset AS class_label, '{f}' AS feature, count(*) / (SELECT count(*) FROM tc) AS prior, "
    f"avg({f}) AS mean, var_pop({f}) AS var_pop FROM tc GROUP BY underdog_upset" for f in X.MODEL_FEATURES) + ")\nSELECT * FROM nb"
