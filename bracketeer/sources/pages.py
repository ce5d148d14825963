"""Extraction of links and bracket games from captured HTML pages.

This is the one step that runs Python per page: each captured page is one
row, parsed with the standard library's HTML parser inside
``mapInPandas`` (Arrow batches of pages in, extracted rows out). Pages are
independent, so the work spreads over all tasks; a page is parsed in one
piece and never split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

LINK_SCHEMA = "page_id long, link_ord int, href string, title string, link_text string"
GAME_SCHEMA = "page_id long, bracket_id long, game_ord int, seed int, team string, seed_b int, team_b string"

DIGITS = re.compile(r"\d+")


class _Links(HTMLParser):
    """Every ``a`` element in document order: href, title and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[list] = []
        self._open: list[int] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            a = dict(attrs)
            self.links.append([a.get("href"), a.get("title"), ""])
            self._open.append(len(self.links) - 1)

    def handle_endtag(self, tag):
        if tag == "a" and self._open:
            self._open.pop()

    def handle_data(self, data):
        for i in self._open:
            self.links[i][2] += data


class _BracketGames(HTMLParser):
    """Games of a bracket page: each ``dl`` inside ``div id="brackets"``;
    from its first ``dt`` the link titles (teams) and the text (seeds)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.games: list[tuple[list[str | None], str]] = []
        self._div_depth = 0
        self._in_dl = False
        self._dt_seen = False
        self._in_dt = False
        self._titles: list[str | None] = []
        self._text = ""

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            if self._div_depth:
                self._div_depth += 1
            elif dict(attrs).get("id") == "brackets":
                self._div_depth = 1
            return
        if not self._div_depth:
            return
        if tag == "dl":
            self._in_dl, self._dt_seen, self._titles, self._text = True, False, [], ""
        elif tag == "dt" and self._in_dl and not self._dt_seen:
            self._in_dt = True
        elif tag == "a" and self._in_dt:
            self._titles.append(dict(attrs).get("title"))

    def handle_endtag(self, tag):
        if tag == "div" and self._div_depth:
            self._div_depth -= 1
        elif tag == "dt" and self._in_dt:
            self._in_dt, self._dt_seen = False, True
        elif tag == "dl" and self._in_dl:
            self._in_dl = False
            self.games.append((self._titles, self._text))

    def handle_data(self, data):
        if self._in_dt:
            self._text += data


def page_links(html: str) -> list[list]:
    """(href, title, text) of every link of one page, in document order."""
    p = _Links()
    p.feed(html or "")
    p.close()
    return p.links


def page_games(html: str) -> list[tuple]:
    """(seed, team, seed_b, team_b) of every game of one bracket page; a
    game without links is skipped, one link leaves a hole (team_b null)."""
    p = _BracketGames()
    p.feed(html or "")
    p.close()
    out = []
    for titles, text in p.games:
        if not titles:
            continue
        seeds = [int(d) for d in DIGITS.findall(text)]
        out.append((seeds[0] if seeds else None, titles[0],
                    seeds[1] if len(seeds) > 1 else None, titles[1] if len(titles) > 1 else None))
    return out


def _links_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for page_id, html in zip(b["page_id"], b["html"]):
            for i, (href, title, text) in enumerate(page_links(html)):
                rows.append((page_id, i, href, title, text))
        yield pd.DataFrame(rows, columns=["page_id", "link_ord", "href", "title", "link_text"])


def _games_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for page_id, bracket_id, html in zip(b["page_id"], b["bracket_id"], b["html"]):
            for i, (seed, team, seed_b, team_b) in enumerate(page_games(html)):
                rows.append((page_id, bracket_id, i, seed, team, seed_b, team_b))
        yield pd.DataFrame(rows, columns=["page_id", "bracket_id", "game_ord", "seed", "team", "seed_b", "team_b"]).astype(
            {"seed": "Int32", "seed_b": "Int32"})


def extract_links(pages: DataFrame) -> DataFrame:
    """Every link of every captured page (page_id, html)."""
    return pages.select("page_id", "html").mapInPandas(_links_batches, LINK_SCHEMA)


def extract_bracket_games(pages: DataFrame) -> DataFrame:
    """Start games of every captured bracket page (page_id, bracket_id, html)."""
    return pages.select("page_id", "bracket_id", "html").mapInPandas(_games_batches, GAME_SCHEMA)
