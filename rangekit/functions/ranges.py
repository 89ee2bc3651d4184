"""Column expressions for closed serial ranges ``[lo, hi]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_DIGITS = 10


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed(lo: str | Column = "lo", hi: str | Column = "hi") -> Column:
    """True for a range with both bounds and ``lo <= hi``; NULL bounds give False."""
    lo, hi = col(lo), col(hi)
    return F.coalesce(lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.lit(False))


def range_size(lo: str | Column = "lo", hi: str | Column = "hi") -> Column:
    """Number of serials, ``hi - lo + 1`` as written (negative when inverted)."""
    return col(hi) - col(lo) + F.lit(1)


def padded_serial(c: str | Column) -> Column:
    """Serial as 10-digit text with leading zeros, the form printed on cards."""
    return F.lpad(col(c).cast("string"), SERIAL_DIGITS, "0")


def range_label(lo: str | Column = "lo", hi: str | Column = "hi") -> Column:
    """Display label ``0000000001 - 0000000020``."""
    return F.concat_ws(" - ", padded_serial(lo), padded_serial(hi))


def overlaps(lo1, hi1, lo2, hi2) -> Column:
    """Closed intervals share a point: ``[1,5]`` meets ``[5,9]``, not ``[6,9]``."""
    return (col(lo1) <= col(hi2)) & (col(lo2) <= col(hi1))


def overlap_size(lo1, hi1, lo2, hi2) -> Column:
    return F.least(col(hi1), col(hi2)) - F.greatest(col(lo1), col(lo2)) + F.lit(1)
