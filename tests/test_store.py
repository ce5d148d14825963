"""Stored tables: a second request reuses the stored copy without building,
an attempt without Spark's commit marker is ignored, and a changed input
gives another fingerprint."""

from __future__ import annotations

import os

from bracketeer.session import shared_dir, table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent


def test_reuse_and_incomplete_attempts(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    fp = "fingerprint-for-test-" + os.path.basename(str(tmp_path))
    # An interrupted earlier build: a folder without the commit marker.
    broken = os.path.join(shared_dir(spark).replace("file:", ""), "tables", "numbers", fp, "attempt-0")
    os.makedirs(broken)
    first = materialize_if_absent(spark, "numbers", fp, build)
    again = materialize_if_absent(spark, "numbers", fp, build)
    assert calls == [1]
    assert sorted(r.x for r in first.collect()) == sorted(r.x for r in again.collect()) == [0, 1, 2, 3, 4]


def test_fingerprint_follows_inputs(spark, tmp_path):
    path = tmp_path / "input.txt"
    path.write_text("a")
    one = input_fingerprint(spark, [str(path)])
    assert one == input_fingerprint(spark, [str(path)])
    path.write_text("ab")
    assert one != input_fingerprint(spark, [str(path)])


def test_fingerprint_sees_files_at_any_depth(spark, tmp_path):
    part = tmp_path / "table" / "season=2000" / "part-0"
    part.parent.mkdir(parents=True)
    part.write_text("a")
    os.utime(part, (1000, 1000))
    one = input_fingerprint(spark, [str(tmp_path / "table")])
    part.write_text("b")
    os.utime(part, (2000, 2000))
    assert one != input_fingerprint(spark, [str(tmp_path / "table")])


def test_labelled_games_come_with_a_name_report(spark, sf_dir):
    from bracketeer.plans import labelled

    labelled.labelled_games(spark, sf_dir).count()
    # Other data folders have stored tables of their own.
    own = input_fingerprint(spark, [table_path(sf_dir, t) for t in labelled.LABELLED_INPUTS])
    tables = os.path.join(shared_dir(spark).replace("file:", ""), "tables")
    games, report = (os.path.join(folder, *os.listdir(folder)) for folder in (os.path.join(tables, t, own) for t in ("labelled_games", "unmatched_game_names")))
    want = labelled.unmatched_game_names(spark, sf_dir)
    assert spark.read.parquet(report).exceptAll(want).count() == 0
    seasons = [f for f in os.listdir(games) if f.startswith("season=")]
    assert seasons and all(len([p for p in os.listdir(os.path.join(games, s)) if p.endswith(".parquet")]) <= 2 for s in seasons)
