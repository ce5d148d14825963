"""Tournament round names and their numbers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round names of a 68-entry knockout tournament, in play order; the position
# in this list is the round number (0 = play-in ... 6 = final).
ROUND_NAMES = [
    "Play-In",
    "First Round",
    "Second Round",
    "Sweet 16",
    "Elite Eight",
    "Final Four",
    "National Championship",
]

FINAL_ROUND = len(ROUND_NAMES) - 1


def round_number(name: Column | str) -> Column:
    """Exact, case-sensitive round name to its number; unknown names give null."""
    name = F.col(name) if isinstance(name, str) else name
    mapping = F.create_map(*chain.from_iterable((F.lit(n), F.lit(i)) for i, n in enumerate(ROUND_NAMES)))
    return F.try_element_at(mapping, name)


def round_name(number: Column | str) -> Column:
    """Round number to its name; numbers outside 0-6 give null."""
    number = F.col(number) if isinstance(number, str) else number
    names = F.array(*[F.lit(n) for n in ROUND_NAMES])
    n = number.cast("int")
    return F.when((n >= 0) & (n <= FINAL_ROUND), F.element_at(names, n + 1))
