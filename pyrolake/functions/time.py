"""Acquisition time arithmetic.

Feeds carry an acquisition date plus an ``HHMM`` integer.  The instant is
built by arithmetic, not by parsing: ``75`` is 01:15 and ``2400`` the next
midnight.  Everything stays on wall-clock ``timestamp_ntz`` values, so the
session time zone and daylight-saving changes never shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyrolake.functions._util import as_col


def hhmm_split(hhmm) -> tuple[Column, Column]:
    """Split an ``HHMM`` integer into (hours, minutes).

    Division truncates toward zero and the remainder keeps the sign of the
    dividend, so ``-130`` gives (-1, -30).
    """
    t = as_col(hhmm).cast("int")
    return (t / F.lit(100)).cast("int"), t % 100


def hhmm_minutes(hhmm) -> Column:
    """Minutes after midnight encoded by an ``HHMM`` integer (may roll over)."""
    hours, minutes = hhmm_split(hhmm)
    return hours * 60 + minutes


def acquisition_datetime(acq_date, acq_time) -> Column:
    """``acq_date`` at 00:00 plus ``HHMM`` as minutes, as ``timestamp_ntz``.

    NULL when either input is NULL.  A date or a timestamp is accepted; a
    timestamp keeps its own wall-clock time of day and is added to.
    """
    base = as_col(acq_date).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", hhmm_minutes(acq_time), base)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def date_to_epoch(d) -> Column:
    """Seconds from 1970-01-01 00:00 to a date or wall-clock timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), as_col(d).cast("timestamp_ntz"))


def time_offset(epoch_seconds, hours, minutes) -> Column:
    """Shift an epoch-seconds value by hours and minutes."""
    return as_col(epoch_seconds) + as_col(hours) * 3600 + as_col(minutes) * 60


def epoch_to_string(epoch_seconds) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text."""
    return timestamp_text(F.timestamp_add("SECOND", as_col(epoch_seconds), _epoch()))


def timestamp_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp (NULL stays NULL)."""
    # a cast, since date_format() would move times that the session's zone skips
    return F.substring(as_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)
