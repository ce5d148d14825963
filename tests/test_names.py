"""Proposed name replacements on small invented pages."""

from __future__ import annotations

from bracketeer.operators.names import left_over, proposals
from bracketeer.plans.names import alias_proposals

NAMES = "domain string, division_id long, name string"


def test_proposals_by_hand(spark):
    """St. X stands beside Saint X in two divisions and beside others in one;
    a tie goes to the closer spelling, then to the first name."""
    froms = [("d", 1, "St. X"), ("d", 1, "Same"), ("d", 2, "St. X"), ("d", 2, "Same"), ("d", 3, "Yale"), ("d", 4, "Zed"), ("d", 5, "Lone"),
             ("d", 6, "Only"), ("d", 6, None), ("e", 1, "Ärm")]
    tos = [("d", 1, "Saint X"), ("d", 1, "Same"), ("d", 1, "St. Y"), ("d", 2, "Saint X"), ("d", 2, "Same"), ("d", 3, "yal"), ("d", 3, "Harvard"),
           ("d", 4, "Zec"), ("d", 4, "Zeb"), ("d", 6, "Only"), ("d", 7, "Nobody"), ("e", 1, "Arme"), ("e", 1, "ärmx"), ("d", 5, None)]
    left = left_over(spark.createDataFrame(froms, NAMES), spark.createDataFrame(tos, NAMES))
    listed = spark.createDataFrame([("d", "St. X", "Saint X"), ("e", "Yale", "yal")], "domain string, from_name string, to_name string")
    assert sorted(tuple(r) for r in proposals(left, listed).collect()) == [
        ("d", "St. X", "Saint X", 2, 2, True), ("d", "Yale", "yal", 1, 1, False), ("d", "Zed", "Zeb", 1, 1, False),
        ("e", "Ärm", "ärmx", 1, 1, False)]
    alone = left_over(spark.createDataFrame([("d", 1, "A"), ("d", 1, "B")], NAMES), spark.createDataFrame([("d", 1, "A")], NAMES))
    assert [tuple(r) for r in proposals(alone, listed).collect()] == [("d", "B", None, 1, 0, False)]


def test_rows_without_a_division_and_repeated_rows(spark):
    """Names of no division meet nothing; a name listed twice counts once."""
    froms, tos = [("d", None, "A"), ("d", 1, "B"), ("d", 1, "B"), ("d", 2, "C")], [("d", None, "Z"), ("d", 1, "Y"), ("d", 1, "Y"), ("d", 3, "C")]
    left = left_over(spark.createDataFrame(froms, NAMES), spark.createDataFrame(tos, NAMES))
    assert sorted((r.domain, r.division_id, r["name"], r.is_from) for r in left.collect()) == [("d", 1, "B", True), ("d", 1, "Y", False)]


def test_pages_are_read_once(spark, sf_dir):
    """Proposals are made from the names left over, not from the pages again."""
    assert {f.split("/")[-1] for f in alias_proposals(spark, sf_dir).inputFiles()} == {"name_aliases.parquet"}
