"""Literals for timestamps and dates, free of any process time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; datetimes are taken as wall-clock values."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date | datetime | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")
