"""The data table of archived season pages, line by line.

A page holds a legend and one data table, which its kind names. The page is
parsed once, as a stream of tags; what a line's cells mean is decided
afterwards with column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of page whose table has the kind for its id, and those known by class.
BY_ID = ("standings", "advanced", "ratings", "coaches")
BY_CLASS = {"results": "search-results"}

LINES = ("page_id long, division_id long, season int, league_id long, captured_at timestamp, kind string, row_ord int, line int, "
         "cells array<struct<column_name:string,value:string,href:string>>")
CELLS = pa.list_(pa.struct([(name, pa.string()) for name in ("column_name", "value", "href")]))
PAGE = ["page_id", "division_id", "season", "league_id", "captured_at", "kind"]


class _TableLines(HTMLParser):
    """Cells of each line of the first table that ``kind`` names. A cell ends
    where the next one or the next line begins, closed or not; tables inside
    a cell count as its text."""

    def __init__(self, kind: str):
        super().__init__(convert_charrefs=True)
        self.kind = kind
        self.lines: list[list[list]] = []
        self._depth = 0
        self._done = False
        self._cell: list | None = None

    def _is_data(self, attrs: dict) -> bool:
        if self.kind in BY_ID:
            return attrs.get("id") == self.kind
        return self.kind in BY_CLASS and BY_CLASS[self.kind] in (attrs.get("class") or "").split()

    def handle_starttag(self, tag, attrs):
        if tag == "table" and (self._depth or not self._done and self._is_data(dict(attrs))):
            self._depth += 1
        elif self._depth == 1 and tag in ("tr", "td", "th"):
            self._cell = None
            if tag == "tr":
                self.lines.append([])
            elif tag == "td" and self.lines:
                self._cell = [dict(attrs).get("data-stat"), "", None]
                self.lines[-1].append(self._cell)
        elif self._cell and tag == "a" and self._cell[2] is None:
            self._cell[2] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag == "table" and self._depth:
            self._depth -= 1
            self._done = not self._depth
        if self._depth <= 1 and tag in ("td", "tr", "table"):
            self._cell = None

    def handle_data(self, data):
        if self._cell:
            self._cell[1] += data


def table_lines(html: str | None, kind: str) -> list[list[list]]:
    """(column, text, link) of every ``td`` cell of each line; header lines
    have no such cell. A page without its table has no lines."""
    parser = _TableLines(kind)
    parser.feed(html or "")
    parser.close()
    return parser.lines


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one page after another, so that a task holds no more than the
    cells of a page."""
    for batch in batches:
        fields = pa.schema([*(batch.schema.field(c) for c in PAGE), ("row_ord", pa.int32()), ("line", pa.int32()), ("cells", CELLS)])
        for i in range(batch.num_rows):
            page, = batch.slice(i, 1).to_pylist()
            lines = [(at, cells) for at, cells in enumerate(table_lines(page.pop("html"), page["kind"])) if cells]
            rows = [{**page, "row_ord": at, "line": n, "cells": [dict(zip(("column_name", "value", "href"), c)) for c in cells]}
                    for n, (at, cells) in enumerate(lines)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, fields)


def extract_lines(pages: DataFrame) -> DataFrame:
    """Lines with cells of all pages: ``row_ord`` counts every line of the
    table, headers included, and ``line`` those with cells."""
    return pages.select(*PAGE, "html").mapInArrow(_parse, LINES)


def extract_cells(lines: DataFrame) -> DataFrame:
    """One row per cell, in its place in the line."""
    return lines.select("page_id", "kind", "row_ord", F.posexplode("cells").alias("cell", "c")).select(
        "page_id", "kind", "row_ord", "cell", "c.column_name", "c.value", "c.href")


def named_cell(name: str) -> Column:
    """Text of the line's first cell of a name; null where it has none."""
    return F.get(F.filter("cells", lambda c: c["column_name"] == name), F.lit(0))["value"].alias(name)


def linked_cell(place: int) -> Column:
    """Text of the line's first, second, ... cell with a link."""
    return F.get(F.filter("cells", lambda c: c["href"].isNotNull()), F.lit(place))["value"]


def placed_cell(place: int) -> Column:
    return F.get("cells", F.lit(place))["value"]
