"""Calendar helpers for order dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start_ts(d: Column) -> Column:
    """First day of the month of a DATE, as the TIMESTAMP 00:00 UTC of that day.

    Built from its parts with an explicit zone, so the instant does not depend
    on the session time zone.
    """
    return F.make_timestamp(F.year(d), F.month(d), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP literal read as UTC wall-clock time, whatever the session zone.

    ``text`` is ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``; an explicit zone
    suffix, if present, is kept.
    """
    t = text.strip()
    if len(t) == 10:
        t += " 00:00:00"
    if not (t.endswith("Z") or re.search(r"[+-]\d{2}:?\d{2}$", t)):
        t += "Z"
    return F.lit(t).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start_date(d: Column) -> Column:
    """First day of the month of a DATE, as a DATE."""
    return F.trunc(d, "MM")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Year, quarter (1-4), month (1-12) and day of week (1 Sunday .. 7 Saturday)."""
    return {
        "order_year": F.year(d),
        "order_quarter": F.quarter(d),
        "order_month": F.month(d),
        "order_day_of_week": F.dayofweek(d),
    }
