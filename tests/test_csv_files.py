"""Start brackets written as headered text files and read back: an exact
round trip on rows built here, with an unknown opponent, a name holding a
comma and quotes, names with blanks at their ends, and a non-ASCII name (all names made up for the test)."""

from __future__ import annotations

import os

from bracketeer.sources.csv_files import read_start_brackets, write_start_brackets


def test_round_trip(spark, tmp_path):
    rows = [
        (5, 0, 0, 16, "North Ridge", 16, "Lake, Vale"),
        (5, 1, 0, 1, 'Stone "Old" College', 0, None),
        (5, 1, 1, 8, "Pine État", 9, "Oak Tech"),
        (9, 1, 0, 2, "Ash ", 15, " Birch A&M"),
    ]
    slots = spark.createDataFrame(rows, "bracket_id long, round int, slot int, seed int, team string, seed_b int, team_b string")
    out = str(tmp_path / "brackets")
    write_start_brackets(slots, out)
    files = [f for d in os.listdir(out) if d.startswith("bracket_id=") for f in os.listdir(os.path.join(out, d))
             if f.endswith(".csv")]
    assert len(files) == 2
    first = open(os.path.join(out, "bracket_id=5", [f for f in os.listdir(os.path.join(out, "bracket_id=5"))
                                                   if f.endswith(".csv")][0]), encoding="utf-8").read().splitlines()
    assert first[0] == "Seed,Team,Seed.1,Team.1"
    back = sorted(tuple(r) for r in read_start_brackets(spark, out).collect())
    assert back == [
        (5, 0, 16, "North Ridge", 16, "Lake, Vale"),
        (5, 1, 1, 'Stone "Old" College', 0, None),
        (5, 2, 8, "Pine État", 9, "Oak Tech"),
        (9, 0, 2, "Ash ", 15, " Birch A&M"),
    ]
