"""Zone-less times read as UTC wall-clock, without consulting the session time zone.

Play times and delivery times are stored as zone-less values holding UTC
wall-clock time. Spark's casts between zone-less and zoned timestamps, and
functions such as ``timestamp_diff`` or ``date_trunc``, go through the
session time zone; these helpers use only field extraction and an explicit
'UTC' zone, so a session in any zone gets the same instants and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(c: Column | str) -> Column:
    """The instant (TIMESTAMP) at which a zone-less UTC wall-clock value happened."""
    c = _col(c)
    seconds = F.substring_index(c.cast("string"), ":", -1).cast("decimal(9,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def utc_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less UTC wall-clock value."""
    return F.unix_micros(utc_instant(c))


def hour_of(c: Column | str) -> Column:
    """A zone-less value truncated to its hour, staying zone-less."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
