"""Name replacements found by comparing the names of one page with those of
another: a name that is missing there stands beside the few names that are
missing here, and the right one does so season after season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.session import checkpointed

PAGE = ["domain", "division_id"]


def left_over(names: DataFrame, others: DataFrame) -> DataFrame:
    """Names (domain, division_id, name) without an equal on the other side,
    with ``is_from`` for those of the first side. Divisions that have names on
    one side only are left out.

    The pages are read once: the names they spell differently are few, and
    are kept with one nameless row for all that a division's sides share.
    """
    both = names.withColumn("is_from", F.lit(True)).unionByName(others.withColumn("is_from", F.lit(False))).where("name is not null")
    sides = both.groupBy(*PAGE, "name").agg(F.bool_or("is_from").alias("is_from"), F.bool_and("is_from").alias("only_from"))
    found = checkpointed(sides.select(*PAGE, F.when(F.col("is_from") == F.col("only_from"), F.col("name")).alias("name"), "is_from").distinct())
    known = found.groupBy(*PAGE).agg(F.bool_or("is_from").alias("here"), F.bool_or(F.isnull("name") | ~F.col("is_from")).alias("there"))
    return found.where("name is not null").join(known.where("here and there"), PAGE, "left_semi")


def proposals(left: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each left-over name of the first side: the number of divisions, the
    name left over beside it in most of them (``to_name``, ``together``), and
    whether ``aliases`` list that pair. Ties go to the closest spelling, then
    to the first name. Pairs are made inside a division only, of the few names
    that its pages spell differently.
    """
    froms = left.where("is_from").select(*PAGE, F.col("name").alias("from_name"))
    tos = left.where("not is_from").select(*PAGE, F.col("name").alias("to_name"))
    pairs = froms.join(tos, PAGE).groupBy("domain", "from_name", "to_name").agg(F.count("*").alias("together"))
    edits = F.levenshtein(F.lower("from_name"), F.lower("to_name"))
    best = (pairs.groupBy("domain", "from_name")
            .agg(F.min(F.struct((-F.col("together")).alias("less"), edits.alias("edits"), "to_name")).alias("best")))
    listed = aliases.select("domain", "from_name", "to_name").distinct().withColumn("listed", F.lit(True))
    return (froms.groupBy("domain", "from_name").agg(F.count("*").alias("divisions"))
            .join(best, ["domain", "from_name"], "left")
            .select("domain", "from_name", F.col("best.to_name").alias("to_name"), "divisions",
                    F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("together"))
            .join(listed, ["domain", "from_name", "to_name"], "left")
            .select("domain", "from_name", "to_name", "divisions", "together", F.coalesce("listed", F.lit(False)).alias("listed")))
