"""Feature engineering over labelled games: point differentials, relative
(underdog minus favourite) figures, the reproducible train/test split,
balanced folds, population standardisation, imputation and the profiling
statistics of the features.

Fitting steps (standardisation, imputation) aggregate once and keep the
fitted values, one per feature or per season, never per row; applying
them is a column expression or a broadcast join of that bounded table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.functions.numbers import mean_of_rounded, null_if_nan

# Paired season figures turned into underdog-minus-favourite features.
RELATIVE_FIGURES = ["wl_pct", "srs", "sos", "pts_diff"]
# Model features: both seeds stay absolute, the rest are relative figures.
MODEL_FEATURES = ["seed_f", "seed_u", "wl_pct_rel", "srs_rel", "sos_rel", "pts_diff_rel"]
LABEL = "underdog_upset"
GAME_KEY = ["division_id", "game_ord"]

# Reproducible split: a game is in the test side when the first 8 hex
# digits of md5('42|division_id|game_ord') are below '33333333' (one fifth).
SPLIT_SEED = "42"
TEST_CUT = "33333333"
FOLDS = 4


def point_differential(games: DataFrame) -> DataFrame:
    """Points per game minus points allowed per game, per side."""
    return (games.withColumn("pts_diff_f", F.col("pts_pg_f") - F.col("opp_pg_f"))
            .withColumn("pts_diff_u", F.col("pts_pg_u") - F.col("opp_pg_u")))


def relative_features(games: DataFrame) -> DataFrame:
    """Underdog value minus favourite value of every paired figure; swapping
    the roles negates each one. Expects the point differential columns."""
    return games.select("*", *[(F.col(f"{x}_u") - F.col(f"{x}_f")).alias(f"{x}_rel") for x in RELATIVE_FIGURES])


def split_hash(seed: str = SPLIT_SEED) -> Column:
    """md5 of '<seed>|division_id|game_ord' as hex text; depends only on the
    game key, never on row order or partitioning."""
    return F.md5(F.concat_ws("|", F.lit(seed), F.col("division_id").cast("string"), F.col("game_ord").cast("string")))


def with_side(games: DataFrame) -> DataFrame:
    """Adds ``side`` = 'test' for about one fifth of games, else 'train'."""
    return games.withColumn("side", F.when(F.substring(split_hash(), 1, 8) < TEST_CUT, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(train: DataFrame, k: int = FOLDS, label: str = LABEL) -> DataFrame:
    """Fold 0..k-1 per game, balanced within each label class: the class's
    rows ordered by the split hash (then key) are cut into k groups whose
    sizes differ by at most one, earlier groups larger.

    The rank of a row within its class is computed without sorting a whole
    class in one task: rows fall into 65,536 hash-prefix buckets (ordered
    like the hash itself); a small table of bucket sizes gives each bucket's
    starting offset, and rows are ranked only within their bucket.
    """
    cls = F.coalesce(F.col(label).cast("int"), F.lit(-1))
    df = (train.withColumn("_cls", cls).withColumn("_h", split_hash())
          .withColumn("_bucket", F.substring("_h", 1, 4)))
    sizes = df.groupBy("_cls", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_cls").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_size").over(Window.partitionBy("_cls")))
               .drop("_size"))
    # At most 2 x 65,536 rows: a bounded table, safe to broadcast.
    ranked = df.join(F.broadcast(offsets), ["_cls", "_bucket"])
    local = F.row_number().over(Window.partitionBy("_cls", "_bucket").orderBy("_h", *GAME_KEY))
    ranked = ranked.withColumn("_r", F.col("_offset") + local - 1)
    q = F.floor(F.col("_n") / k)
    m = F.col("_n") % k
    big = m * (q + 1)
    fold = (F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1)))
            .otherwise(m + F.floor((F.col("_r") - big) / F.greatest(q, F.lit(1)))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_cls", "_h", "_bucket", "_offset", "_n", "_r")


def fit_standardizer(train: DataFrame, features: list[str] = MODEL_FEATURES) -> dict[str, tuple]:
    """Mean and population standard deviation of each feature over non-null
    training values; scale = std, or 1 when it is 0 or null. One
    aggregation; the result holds one entry per feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    stats = {}
    for f in features:
        mean, std = row[f"m_{f}"], row[f"s_{f}"]
        scale = std if std not in (None, 0.0) and std == std else 1.0
        stats[f] = (mean, std, scale)
    return stats


def statistics_frame(spark, stats: dict[str, tuple]) -> DataFrame:
    """The fitted statistics as rows (feature, mean, std_pop, scale),
    sorted by feature name."""
    rows = [(f, stats[f][0], stats[f][1], float(stats[f][2])) for f in sorted(stats)]
    return spark.createDataFrame(rows, "feature string, mean double, std_pop double, scale double")


def standardize(df: DataFrame, stats: dict[str, tuple], suffix: str = "") -> DataFrame:
    """(value - mean) / scale for every fitted feature, matched by name,
    into ``<feature><suffix>`` (in place without a suffix); nulls stay null."""
    out = df
    for f, (mean, _std, scale) in stats.items():
        m = F.lit(mean).cast("double") if mean is not None else F.lit(None).cast("double")
        out = out.withColumn(f + suffix, (F.col(f).cast("double") - m) / F.lit(float(scale)))
    return out


def complete_rows(df: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with a label and every feature present (what a model can use)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in features + [label]])
    return df.filter(cond)


def _corr(a: str, b: str) -> Column:
    return null_if_nan(F.corr(F.col(a).cast("double"), F.col(b).cast("double")))


def target_correlation(df: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """|Pearson r| of each feature with the label, weakest first; null for
    a constant feature. One aggregation, then one row per feature."""
    row = df.agg(*[F.abs(_corr(f, label)).alias(f) for f in features])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("abs_corr"))
                                          for f in features])).alias("r")).select("r.*")
    return long.orderBy(F.col("abs_corr").asc_nulls_last(), "feature")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included: 1, or
    null for a constant column), from one pass over the rows.

    Each row is taken once per column, as ``x`` beside all columns. So one
    aggregation holds a correlation per column, not one per pair: Spark
    compiles aggregations of up to 100 fields, and a correlation takes six.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"v_{j}") for j, c in enumerate(columns)])
    per_column = (values.select("*", F.posexplode(F.array(*values.columns)).alias("i", "x"))
                  .groupBy("i").agg(F.stddev_pop("x").alias("std"), *[_corr("x", v).alias(v) for v in values.columns[1:]]))
    aggs, cells = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i <= j:
                r = F.when(F.col("std") > 0, F.lit(1.0)) if i == j else F.col(f"v_{j}")
                aggs.append(F.max(F.when(F.col("i") == i, r)).alias(f"c_{i}_{j}"))
            src = f"c_{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(src).alias("r")))
    return per_column.agg(*aggs).select(F.explode(F.array(*cells)).alias("x")).select("x.*")


def histogram(df: DataFrame, features: list[str], group: str = "season", bins: int = 10) -> DataFrame:
    """Equal-width bins per feature, over all rows (group null) and per
    group value: bounds from the min and max of the non-null values in that
    scope (a constant feature spans value - 0.5 to value + 0.5); the top
    value falls into the last bin. Only non-empty bins appear.

    Rows are unpivoted to (feature, group, x) once; the per-scope bounds are
    a small aggregate (features x groups) broadcast back to the rows.
    """
    long = (df.select(F.col(group).alias("_g"),
                      F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                          for f in features])).alias("v"))
            .select("_g", "v.feature", "v.x").filter(F.col("x").isNotNull())
            .withColumn(group, F.explode(F.array(F.col("_g"), F.lit(None).cast(df.schema[group].dataType))))
            .drop("_g"))
    ranges = long.groupBy("feature", group).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranges = (ranges.withColumn("_const", F.col("lo") == F.col("hi"))
              .withColumn("lo", F.when(F.col("_const"), F.col("lo") - 0.5).otherwise(F.col("lo")))
              .withColumn("width", F.when(F.col("_const"), F.lit(1.0 / bins)).otherwise((F.col("hi") - F.col("lo")) / bins))
              .select(F.col("feature").alias("_rf"), F.col(group).alias("_rg"), "lo", "width"))
    joined = long.join(F.broadcast(ranges), (F.col("feature") == F.col("_rf")) & F.col(group).eqNullSafe(F.col("_rg")))
    binned = joined.select("feature", group, "lo", "width",
                           F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("int").alias("bin"))
    return (binned.groupBy("feature", group, "bin")
            .agg(F.first("lo").alias("lo"), F.first("width").alias("width"), F.count(F.lit(1)).alias("n"))
            .select("feature", group, "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"), "n"))


def class_statistics(df: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Per class: prior (class share of rows) and each feature's mean and
    population variance within the class, as Gaussian naive Bayes holds
    them. One aggregation per class; the prior's total comes from the
    class-level frame (one row per class)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        aggs += [F.avg(F.col(f)).alias(f"m_{f}"), F.var_pop(F.col(f)).alias(f"v_{f}")]
    per_class = (df.groupBy(F.col(label).alias("class_label")).agg(*aggs)
                 .withColumn("prior", F.col("_rows") / F.sum("_rows").over(Window.partitionBy())))
    cells = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"v_{f}").alias("var_pop"))
             for f in features]
    return (per_class.select("class_label", "prior", F.explode(F.array(*cells)).alias("c"))
            .select("class_label", "c.feature", "prior", "c.mean", "c.var_pop"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column (only columns with nulls), most first, then name.
    One aggregation over the table, then one row per column."""
    columns = columns or df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                                          for c in columns])).alias("r")).select("r.*")
    return long.filter(F.col("null_count") > 0).orderBy(F.col("null_count").desc(), "column_name")


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def fit_imputer(df: DataFrame, by_season: list[str], overall: list[str], digits: int = 1) -> DataFrame:
    """Fill values for imputation: per season the mean of each
    ``by_season`` column, and the overall mean of each ``overall`` column,
    all rounded half to even. The result has one row per season; the
    overall means come from the season rows (sums and counts), so no pass
    over the games is needed twice."""
    aggs = []
    for c in by_season:
        aggs.append(mean_of_rounded(c, digits).alias(f"fill_{c}"))
    for c in overall:
        aggs += [F.sum(F.rint(F.col(c) * 10.0 ** digits)).alias(f"s_{c}"), F.count(F.col(c)).alias(f"n_{c}")]
    per_season = df.groupBy("season").agg(*aggs)
    everything = Window.partitionBy()
    for c in overall:
        per_season = per_season.withColumn(
            f"fill_{c}", F.rint(F.sum(f"s_{c}").over(everything) / F.sum(f"n_{c}").over(everything)) / 10.0 ** digits)
    return per_season.select("season", *[f"fill_{c}" for c in by_season + overall])


def apply_imputer(df: DataFrame, fills: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls by the fitted fill values; the fill table has one row
    per season, so it is broadcast."""
    joined = df.join(F.broadcast(fills), ["season"], "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"fill_{c}")))
    return joined.drop(*[f"fill_{c}" for c in columns])
