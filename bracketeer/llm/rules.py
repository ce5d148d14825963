"""Quality rules as a ledger of bits: every rule is evaluated once per
document, its failure is one bit, and policies are masks over the bits."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_upper_words long")

#: Rules in the order of their bits: name and the condition of failure over
#: the measurements. New rules go to the end, so that old ledgers stay valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "upper_case": "2 * n_upper_words > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "2 * word_chars < 5 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: Policies by version: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    index: dict[str, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    # Pairs are numbered first, so that a window's code fits 64 bits.
    _, pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(twice)] |= twice
    return int(covered.sum())


def measure(texts: list[str]) -> dict[str, list[int]]:
    """Measurements of each text (see ``MEASURES``)."""
    rows = []
    for text in texts:
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        rows.append((len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
                     len(lines) - len(set(lines)), repeated_words(words), sum(map(str.isupper, words))))
    return dict(zip([c.split()[0] for c in MEASURES.split(", ")], map(list, zip(*rows))))


def failures() -> Column:
    """The bits of the failed rules, from the measurements."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measurements and ``failed``,
    the bits of the rules that the whole text fails. A null text has no words
    and fails ``few_words``; other columns of ``docs`` are not read."""
    return map_texts(docs, MEASURES, measure).withColumn("failed", failures())


def rejects(failed: Column, policy: str = "v1") -> Column:
    """True where the failures count under a policy."""
    return failed.bitwiseAND(F.lit(mask(policy))) != 0


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy, from a ledger alone: how many documents fail it,
    and how many more would stay if only this rule were left out."""
    used = mask(policy)
    names = [(i, n) for i, n in enumerate(RULES) if used >> i & 1]
    bits = F.col("failed").bitwiseAND(F.lit(used))
    counts = rows.groupBy(bits.alias("bits")).count()
    sums = [F.struct(F.lit(n).alias("rule"),
                     F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.col("count"))),
                                F.lit(0)).alias("n_failed"),
                     F.coalesce(F.sum(F.when(F.col("bits") == 1 << i, F.col("count"))),
                                F.lit(0)).alias("n_only")) for i, n in names]
    return counts.agg(F.explode(F.array(*sums)).alias("r")).select("r.*")


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """Rows of ``docs`` that a policy accepts, with their columns; each row is
    judged by its own text, whatever its doc_id."""
    judged = map_texts(docs, MEASURES, measure, whole_rows=True)
    return judged.where(~rejects(failures(), policy)).select("row.*")
