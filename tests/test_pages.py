"""Extraction of bracket games and links from captured HTML: a page made
up for the test with odd parts (a hole with and without a seed, a region
separator, entities, a cut link text, links outside the bracket block),
and the captured pages of the smallest folder checked against their start
brackets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bracketeer.sources import pages as P
from bracketeer.sources.tables import read_table
from compare import data_root

# Made-up page for the test; names are invented.
PAGE = """<html><body>
<a href="/home" title="Home">Home</a>
<div id="brackets"><div class="region">
<dl><dt><a href="/t/1" title="North Ridge">North Ri…</a> 1 <a href="/t/2" title="Lake &amp; Vale">Lake</a> 16</dt>
    <dt><a href="/x" title="Ignored">x</a> 99</dt></dl>
<dl><dt>East region</dt></dl>
<dl><dt><a href="/t/3" title="Stone College">Stone</a> 8</dt></dl>
<dl><dt><a href="/t/4" title="Pine State">Pine</a></dt></dl>
<dl><dt>12 <a href="/t/5" title="Oak Tech">Oak</a> 5 <a href="/t/6" title="Elm U">Elm</a></dt></dl>
</div></div>
<dl><dt><a href="/t/7" title="Outside">Outside</a> 3 <a href="/t/8" title="Also Outside">A</a> 4</dt></dl>
</body></html>"""


def test_page_games_by_hand():
    assert P.page_games(PAGE) == [
        (1, "North Ridge", 16, "Lake & Vale"),
        (8, "Stone College", None, None),
        (None, "Pine State", None, None),
        (12, "Oak Tech", 5, "Elm U"),
    ]


def test_page_links_by_hand():
    links = P.page_links(PAGE)
    assert links[0] == ["/home", "Home", "Home"]
    assert links[1] == ["/t/1", "North Ridge", "North Ri…"]
    assert len(links) == 10


def test_extraction_job_matches_parser(spark):
    pages = spark.createDataFrame([(1, 10, PAGE), (2, 20, ""), (3, 30, None)], "page_id long, bracket_id long, html string")
    got = [tuple(r) for r in P.extract_bracket_games(pages).orderBy("page_id", "game_ord").collect()]
    assert got == [(1, 10, i, *g) for i, g in enumerate(P.page_games(PAGE))]
    assert P.extract_links(pages).count() == 10


def test_captured_pages_follow_start_brackets(spark):
    base = os.path.join(data_root(), "sf0.001")
    games = P.extract_bracket_games(read_table(spark, base, "bracket_pages"))
    slots = read_table(spark, base, "start_slots")
    from pyspark.sql import Window
    ordered = slots.withColumn("game_ord", F.row_number().over(
        Window.partitionBy("bracket_id").orderBy("round", "slot")) - 1)
    j = games.join(ordered.select("bracket_id", "game_ord", F.col("team").alias("t"), F.col("seed").alias("s"),
                                  F.col("team_b").alias("tb")), ["bracket_id", "game_ord"], "full")
    assert j.count() == slots.count()
    assert j.filter(~F.col("team").eqNullSafe(F.col("t")) | ~F.col("seed").eqNullSafe(F.col("s"))
                    | ~F.col("team_b").eqNullSafe(F.col("tb"))).count() == 0
