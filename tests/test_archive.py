"""Archived season pages: tables read from small pages, and games built from
the pages of whole seasons."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import functions as F

from bracketeer.plans import archive
from bracketeer.sources import page_tables as T
from bracketeer.sources.tables import read_table

# A page made up for the test: a legend, headers that come again, escaped
# text, an empty cell, cells without an end tag, and a second data table.
STANDINGS = """<table class="legend"><tr><td>G</td></tr></table>
<table id="standings"><tr><th>School</th></tr>
<tr><td data-stat="school">Oak &amp; Elm&nbsp;TRNY</td><td data-stat="g"></td></tr>
<tr><th>School</th></tr>
<tr><td data-stat="school"><a href="/t/1">Pine</a> U<td>3<a>x</a></tr></table>
<table id="standings"><tr><td>not read</td></tr></table>"""


def test_lines_of_a_page():
    assert T.table_lines(STANDINGS, "standings") == [
        [], [["school", "Oak & Elm TRNY", None], ["g", "", None]], [], [["school", "Pine U", "/t/1"], [None, "3x", None]]]
    assert T.table_lines('<table class="wide search-results"><tr><td>1</td></tr></table>', "results") == [[[None, "1", None]]]
    for page, kind in ((STANDINGS, "coaches"), (STANDINGS, "legend"), ("", "results"), (None, "ratings")):
        assert T.table_lines(page, kind) == []


def test_pages_are_parsed_one_by_one():
    """A task holds the cells of one page, however many pages come at once."""
    pages = [{**dict.fromkeys(T.PAGE, i), "kind": "standings", "html": STANDINGS if i != 1 else None} for i in range(3)]
    found = list(T._parse(iter([pa.RecordBatch.from_pylist(pages)])))
    assert [b.column("page_id").to_pylist() for b in found] == [[0, 0], [2, 2]]


def test_every_cell_gives_one_row(spark, sf_dir):
    pages = read_table(spark, sf_dir, "season_pages").collect()
    cells = archive.archived_page_cells(spark, sf_dir)
    found = {r.page_id: r for r in cells.groupBy("page_id").agg(F.count("*").alias("n"), F.sum(F.length("value")).alias("size")).collect()}
    for page in pages:
        part = page.html.split("</table>", 1)[1]
        values = re.findall("<td[^>]*>(.*?)</td>", part)
        assert found[page.page_id].n == len(values)
        assert found[page.page_id].size == sum(len(html.unescape(re.sub("<[^>]*>", "", v))) for v in values)
    assert cells.groupBy("page_id", "row_ord", "cell").count().where("count > 1").isEmpty()


def test_games_from_pages(spark, sf_dir):
    games = archive.games_from_pages(spark, sf_dir)
    assert games.columns == archive.GAMES
    rows = games.collect()
    assert rows and all(r.season < 1993 and r.seed_f <= r.seed_u and r.round in range(7) for r in rows)
    results = archive.archived_table(spark, sf_dir, "results")
    scores = {(r.page_id, r.line): r for r in results.collect()}
    for r in rows:
        line = scores[r.page_id, r.game_ord]
        first = line.team_a.replace(" ", " ").strip().startswith(r.team_f.replace(" ", " "))
        won = line.score_a > line.score_b if first else line.score_b > line.score_a
        assert r.underdog_upset == int(not won and line.score_a != line.score_b)
    # Most result lines name two entrants that all pages agree on.
    assert len(rows) > 0.5 * results.count()
