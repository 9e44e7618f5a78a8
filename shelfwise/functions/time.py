"""Calendar fields of a purchase instant, always in UTC.

Spark renders timestamps in the session time zone, so ``to_date`` would move a
purchase to another day on a cluster configured for another zone. These helpers
work from microseconds since the epoch and ignore the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column = "purchased_at") -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column = "purchased_at") -> Column:
    """The UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def week_start(ts: str | Column = "purchased_at") -> Column:
    """The Monday on or before the UTC date of an instant."""
    d = utc_date(ts)
    # dayofweek is 1 for Sunday and 2 for Monday, so this is days since Monday.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
