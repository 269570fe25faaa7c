"""Business time: the local wall clock of the run, as text.

Run times and load dates are stored as ``yyyy-MM-dd HH:mm:ss`` / ``yyyy-MM-dd``
text in the business time zone, so that text order is time order. These
expressions turn UTC timestamps into that text; the session time zone should
be UTC so that ``from_utc_timestamp`` shifts by exactly the zone's offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Europe/Moscow"


def _local(ts: Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts)


def local_time_text(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """An instant as local ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_local(ts, zone), "yyyy-MM-dd HH:mm:ss")


def local_date_text(ts: Column, zone: str = BUSINESS_ZONE, days: int = 0) -> Column:
    """The local date of an instant, shifted by ``days``, as ``yyyy-MM-dd``."""
    return F.date_format(F.date_add(F.to_date(_local(ts, zone)), days),
                         "yyyy-MM-dd")
