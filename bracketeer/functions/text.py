"""Column expressions that clean text captured from statistics pages.

Everything here is a plain Spark column expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Marker the standings page appends to every tournament entrant's name:
# a no-break space followed by TRNY (5 characters in all).
ENTRANT_TAG = NBSP + "TRNY"
ENTRANT_TAG_LENGTH = len(ENTRANT_TAG)

# Characters trimmed from both ends of names: plain space and no-break space.
EDGE_SPACE = " " + NBSP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim spaces and no-break spaces from both ends (Spark's one-argument
    ``trim`` leaves the no-break space in place)."""
    return F.trim(_col(c), F.lit(EDGE_SPACE))


def halve_doubled(c: Column | str) -> Column:
    """Undo text that a page capture wrote twice in a row.

    Keeps the first ``len - floor(len / 2)`` characters and trims them; a
    text of fewer than two characters has nothing left after the halving
    and becomes ''.
    """
    c = _col(c)
    n = F.length(c)
    kept = F.substring(c, F.lit(1), n - F.floor(n / 2).cast("int"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(n < 2, F.lit("")).otherwise(trim_space(kept))


def is_entrant(school: Column | str) -> Column:
    """True when a standings name carries the tournament-entrant tag."""
    return _col(school).contains(ENTRANT_TAG)


def entrant_name(school: Column | str) -> Column:
    """Entity name of a tagged standings line: the name without its last
    five characters (the tag), trimmed of spaces and no-break spaces."""
    s = _col(school)
    return trim_space(F.substring(s, F.lit(1), F.length(s) - ENTRANT_TAG_LENGTH))


def untag_name(school: Column | str) -> Column:
    """Entity name of any line: tagged names lose the tag, others are only
    trimmed."""
    s = _col(school)
    return F.when(is_entrant(s), entrant_name(s)).otherwise(trim_space(s))


def blank_to_zero_int(c: Column | str) -> Column:
    """Count text to int: '' reads as 0, unparsable text as null."""
    c = _col(c)
    return F.when(c == "", F.lit(0)).otherwise(c.try_cast("int"))
