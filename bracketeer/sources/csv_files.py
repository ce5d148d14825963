"""Start brackets as headered text files, one per bracket, and back.

The file has the page's shape: header Seed, Team, Seed.1, Team.1 and one
line per start game in (round, slot) order, an unknown team as an empty
field, no row-index column. Writing repartitions by bracket so each
bracket's lines land in one task and one file; reading numbers the lines of
each file in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER = ["Seed", "Team", "Seed.1", "Team.1"]
# Blanks at the ends of names stay, and quotes inside names are doubled, as
# other readers of such files expect.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
SCHEMA = "`Seed` int, `Team` string, `Seed.1` int, `Team.1` string"


def write_start_brackets(slots: DataFrame, path: str) -> None:
    """One headered CSV file per bracket under ``path/bracket_id=<id>/``."""
    rows = (slots.repartition("bracket_id")
            .sortWithinPartitions("bracket_id", "round", "slot")
            .select("bracket_id", F.col("seed").alias("Seed"), F.col("team").alias("Team"),
                    F.col("seed_b").alias("Seed.1"), F.col("team_b").alias("Team.1")))
    rows.write.mode("errorifexists").partitionBy("bracket_id").options(**FORMAT).csv(path)


def read_start_brackets(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: bracket_id (from the folder), line number from 0
    in file order, seed, team, seed_b, team_b (empty fields as null).

    A file of a bracket is far below the split size, so one task reads it
    from start to end and the row ids increase along its lines."""
    df = (spark.read.options(**FORMAT).schema(SCHEMA).csv(path)
          .withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("_file").orderBy("_pos")
    return df.select(F.col("bracket_id").cast("bigint").alias("bracket_id"),
                     (F.row_number().over(w) - 1).cast("int").alias("line"),
                     F.col("`Seed`").alias("seed"), F.col("`Team`").alias("team"),
                     F.col("`Seed.1`").alias("seed_b"), F.col("`Team.1`").alias("team_b"))
