"""Numeric column expressions shared by the cleaning and profiling steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_number(c: Column | str) -> Column:
    """Text holding a number to double; '', null and unparsable text give null."""
    return _col(c).try_cast("double")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals.

    Scales, rounds with ``rint`` (IEEE round-half-even on the binary value)
    and scales back, which is how array libraries round floating point; the
    decimal-based ``bround`` would round values such as 2.675 differently.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def per_game(total: Column | str, games: Column | str, digits: int = 1) -> Column:
    """Season total divided by games played, rounded half to even; null when
    either input is null or no game was played."""
    return round_half_even(F.try_divide(_col(total), _col(games)), digits)


def null_if_nan(c: Column | str) -> Column:
    """Turn a NaN (e.g. a correlation of a constant column) into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def scaled_units(c: Column | str, digits: int) -> Column:
    """A value already rounded to ``digits`` decimals as a whole number of
    units (e.g. 0.711 -> 711.0 at 3 digits); sums of such numbers are exact."""
    return F.rint(_col(c) * F.lit(float(10**digits)))


def mean_of_rounded(c: Column | str, digits: int, window=None) -> Column:
    """Mean of values already rounded to ``digits`` decimals, rounded half to
    even at the same precision. Averaging the exact unit counts keeps a
    true tie (0.711 and 0.710 -> 0.7105 -> 0.710) a tie, which averaging
    the binary fractions would not."""
    units = scaled_units(c, digits)
    s, n = F.sum(units), F.count(units)
    if window is not None:
        s, n = s.over(window), n.over(window)
    return F.rint(s / n) / F.lit(float(10**digits))
