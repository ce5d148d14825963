"""Queries over the live season's brackets: links and games extracted from
captured bracket pages, play-in targets, the start bracket as text files,
every possible pairing, advancing winners, and the model-driven forecast
of whole brackets with its profile."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.rounds import FINAL_ROUND
from bracketeer.operators import brackets as B
from bracketeer.operators import features as X
from bracketeer.plans.features import fitted_statistics
from bracketeer.plans.modeling import chosen_model
from bracketeer.plans.season import SEASON_ENTITY_SQL_CTE, live_season_table
from bracketeer.session import checkpointed, shared_dir, table_path
from bracketeer.sources import pages as P
from bracketeer.sources.csv_files import read_start_brackets, write_start_brackets
from bracketeer.sources.store import input_fingerprint, materialize_if_absent
from bracketeer.sources.tables import read_table


def _slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "start_slots")


def bracket_page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link of the captured bracket pages, in page order."""
    return P.extract_links(read_table(spark, base_dir, "bracket_pages"))


def bracket_page_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start games of each live bracket extracted from its captured page
    (holes where an opponent is not yet known), stored per bracket."""
    pages = read_table(spark, base_dir, "bracket_pages")
    fp = input_fingerprint(spark, [table_path(base_dir, "bracket_pages")])
    stored = materialize_if_absent(spark, "bracket_page_games", fp,
                                   lambda: P.extract_bracket_games(pages).drop("page_id"), partition_by=["bracket_id"])
    return stored.select(F.col("bracket_id").cast("bigint").alias("bracket_id"), "game_ord", "seed", "team", "seed_b", "team_b")


def play_in_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every first-round hole with the play-in game that fills it."""
    return B.play_in_targets(_slots(spark, base_dir))


def start_bracket_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live start bracket written as one headered text file and read
    back (line numbers in file order)."""
    out = f"{shared_dir(spark)}/exports/start_brackets/{uuid.uuid4().hex}"
    write_start_brackets(_slots(spark, base_dir), out)
    return read_start_brackets(spark, out)


def live_entrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct teams of every live bracket with their season figures."""
    return B.with_figures(B.entrants(_slots(spark, base_dir)), live_season_table(spark, base_dir))


def live_pairings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pairing of entrants within each live bracket, oriented, with
    relative features, ready to be scored once."""
    pairs = B.oriented_pairs(live_entrants(spark, base_dir))
    return pairs.select("bracket_id", "team_f", "team_u", "seed_f", "seed_u", "wl_pct_rel", "srs_rel", "sos_rel",
                        F.col("pts_diff_rel"))


def bracket_round_advance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-round pairings of every live bracket when the favourite wins
    each earlier game: play-ins decided, holes filled, first-round winners
    advanced two adjacent slots per game."""
    slots = _slots(spark, base_dir)
    ent = B.entrants(slots).select("*", *[F.lit(None).cast("double").alias(x) for x in B.ENTRANT_FIGURES])
    play_in, first = B.start_games(slots, ent)
    r0 = B.mark_winner(B.seed_rule(B.orient_sides(play_in)))
    r1 = B.mark_winner(B.seed_rule(B.orient_sides(B.fill_holes(first, r0.select("bracket_id", "slot", "target_slot", "w")))))
    nxt = B.advance(r1)
    return nxt.select("bracket_id", "round", "slot", F.col("a.seed").alias("seed"), F.col("a.team").alias("team"),
                      F.col("b.seed").alias("seed_b"), F.col("b.team").alias("team_b"))


SCALED_FEATURES = [f + "_z" for f in X.MODEL_FEATURES]


def _model_predictor(spark: SparkSession, base_dir: str, keep_features: bool = False):
    """Predictor for oriented live games: the chosen model on features
    standardised with the training statistics; a feature a side lacks
    (no live season line) takes the training mean. With ``keep_features``
    the standardised features stay on the games (``<feature>_z``)."""
    stats = fitted_statistics(spark, base_dir)
    model = chosen_model(spark, base_dir)
    scaled = SCALED_FEATURES

    def predict(games: DataFrame) -> DataFrame:
        std = X.standardize(games, stats, suffix="_z").fillna(0.0, subset=scaled)
        out = model(std, scaled).withColumn("underdog_upset", F.col("prediction").cast("int")).drop("score", "prediction")
        return out if keep_features else out.drop(*scaled)
    return predict


def forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast of every live bracket with the chosen model."""
    slots = _slots(spark, base_dir)
    return B.forecast(slots, checkpointed(live_entrants(spark, base_dir)), _model_predictor(spark, base_dir), cut=checkpointed)


def bracket_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live bracket rolled forward: play-ins, hole filling and six
    more rounds, 67 predicted games per bracket, with raw seeds."""
    return forecast(spark, base_dir).select("bracket_id", "round", "round_name", "slot", "seed_f", "team_f", "seed_u",
                                            "team_u", "underdog_upset", "winner")


def live_round_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live bracket, round and slot: the standardised model features of
    the game the forecast plays there, as the model scored it (training
    statistics; a figure an entrant lacks counts as the training mean)."""
    slots = _slots(spark, base_dir)
    fc = B.forecast(slots, checkpointed(live_entrants(spark, base_dir)), _model_predictor(spark, base_dir, keep_features=True),
                    cut=checkpointed, extra=tuple(SCALED_FEATURES))
    return fc.select("bracket_id", "round", "slot", "team_f", "team_u",
                     *[F.col(z).alias(f) for z, f in zip(SCALED_FEATURES, X.MODEL_FEATURES)])


def bracket_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per forecast bracket: games and upsets per round (kind ``round``) and
    per sorted seed pair (``seed_pair``), and every game in the order of
    rounds and slots with its teams and winner (``game``)."""
    fc = (checkpointed(forecast(spark, base_dir))
          .withColumn("lo", F.least("seed_f", "seed_u")).withColumn("hi", F.greatest("seed_f", "seed_u")))
    sums = [F.count(F.lit(1)).alias("games"), F.sum("underdog_upset").alias("upsets")]
    by_round = fc.groupBy("bracket_id", "round").agg(*sums).withColumn("kind", F.lit("round"))
    by_pair = fc.groupBy("bracket_id", "lo", "hi").agg(*sums).withColumn("kind", F.lit("seed_pair"))
    games = fc.select("bracket_id", F.lit("game").alias("kind"), "round", "lo", "hi", F.lit(1).cast("bigint").alias("games"),
                      F.col("underdog_upset").cast("bigint").alias("upsets"), "slot", "team_f", "team_u", "winner")
    return (games.unionByName(by_round, allowMissingColumns=True).unionByName(by_pair, allowMissingColumns=True)
            .orderBy("bracket_id", "kind", "round", "slot", "lo", "hi"))


GAMES_PER_BRACKET = 4 + sum(2 ** (FINAL_ROUND - r) for r in range(1, FINAL_ROUND + 1))


PLAY_IN_TARGETS_SQL = """
WITH holes AS (SELECT bracket_id, slot, seed, team FROM start_slots WHERE round = 1 AND team_b IS NULL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bracket_id, target_slot ORDER BY slot) AS rn
                     FROM start_slots WHERE round = 0) WHERE rn = 1)
SELECT h.bracket_id, h.slot, h.seed, h.team, p.slot AS play_in_slot, p.seed AS seed_a_in, p.team AS team_a_in,
       p.seed_b AS seed_b_in, p.team_b AS team_b_in
FROM holes h LEFT JOIN p ON p.bracket_id = h.bracket_id AND p.target_slot = h.slot"""

START_BRACKET_CSV_SQL = """
SELECT bracket_id, CAST(row_number() OVER (PARTITION BY bracket_id ORDER BY round, slot) - 1 AS INTEGER) AS line,
       seed, team, seed_b, team_b FROM start_slots"""

LIVE_PAIRINGS_SQL = "WITH " + SEASON_ENTITY_SQL_CTE + """,
ls AS (SELECT division_id, entity, wl_pct, srs, sos, pts_pg - opp_pg AS pts_diff FROM se WHERE season = 2021
       QUALIFY row_number() OVER (PARTITION BY division_id, entity
                                  ORDER BY wl_pct NULLS FIRST, srs NULLS FIRST, sos NULLS FIRST, pts_diff NULLS FIRST) = 1),
sides AS (SELECT bracket_id, team, seed, slot_id * 2 AS ord FROM start_slots
          UNION ALL SELECT bracket_id, team_b, seed_b, slot_id * 2 + 1 FROM start_slots),
lent AS (SELECT bracket_id, team, seed, ord FROM
           (SELECT *, row_number() OVER (PARTITION BY bracket_id, team ORDER BY ord) AS rn FROM sides WHERE team IS NOT NULL)
         WHERE rn = 1),
lef AS (SELECT e.*, l.wl_pct, l.srs, l.sos, l.pts_diff FROM lent e
        LEFT JOIN ls l ON l.division_id = e.bracket_id AND l.entity = e.team),
pr AS (SELECT a.bracket_id, a.team AS ta, a.seed AS sa, a.wl_pct AS wa, a.srs AS ra, a.sos AS oa, a.pts_diff AS da,
              b.team AS tb, b.seed AS sb, b.wl_pct AS wb, b.srs AS rb, b.sos AS ob, b.pts_diff AS db,
              (a.seed < b.seed) OR (a.seed = b.seed AND coalesce(a.wl_pct > b.wl_pct, false)) AS fa
       FROM lef a JOIN lef b ON a.bracket_id = b.bracket_id AND a.ord < b.ord)
SELECT bracket_id, CASE WHEN fa THEN ta ELSE tb END AS team_f, CASE WHEN fa THEN tb ELSE ta END AS team_u,
  CASE WHEN fa THEN sa ELSE sb END AS seed_f, CASE WHEN fa THEN sb ELSE sa END AS seed_u,
  CASE WHEN fa THEN wb - wa ELSE wa - wb END AS wl_pct_rel, CASE WHEN fa THEN rb - ra ELSE ra - rb END AS srs_rel,
  CASE WHEN fa THEN ob - oa ELSE oa - ob END AS sos_rel, CASE WHEN fa THEN db - da ELSE da - db END AS pts_diff_rel
FROM pr"""
