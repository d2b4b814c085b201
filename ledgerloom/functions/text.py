"""Text helpers that follow the source system's comparison rules.

The servicing platform compares strings case-blind and ignores trailing
blanks; Spark's default comparison does neither, so keys are folded with
``fold`` before they are compared or grouped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rtrim_blanks(col: Column | str) -> Column:
    """Remove trailing spaces only (leading blanks and other whitespace stay)."""
    return F.rtrim(_c(col))


def fold(col: Column | str) -> Column:
    """Case-blind, trailing-blank-blind comparison key."""
    return F.lower(F.rtrim(_c(col)))


def eq_blind(col: Column | str, value: str) -> Column:
    return fold(col) == F.lit(value.rstrip(" ").lower())


def in_blind(col: Column | str, values) -> Column:
    return fold(col).isin([v.rstrip(" ").lower() for v in values])


def tail_from(col: Column | str, pos: int) -> Column:
    """Substring from 1-based ``pos`` to the end, right-trimmed."""
    c = _c(col)
    return F.rtrim(F.substring(c, pos, 1 << 30))


def flag_y(col: Column | str) -> Column:
    """True when a Y/N text flag says Y (null and N are false)."""
    return F.coalesce(_c(col) == F.lit("Y"), F.lit(False))
