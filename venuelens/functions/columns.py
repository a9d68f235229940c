"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on or off and in any
session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in ISO order, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c, sep: str = ", ") -> Column:
    """Split a delimited string on the exact separator ``sep``.

    No trimming: ``"a,b"`` stays one element with separator ``", "``, ``""``
    gives ``[""]`` and NULL stays NULL.
    """
    return F.split(_col(c), re.escape(sep), -1)


def strict_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-free timestamp.

    Only exactly that shape with two-digit fields and a real calendar date and
    time parses; anything else (unpadded fields, a ``T`` separator, February
    30th, hour 24) gives NULL instead of an error.  The value is never shifted
    by a session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def date_prefix(c) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, else NULL.

    Any time part after the date is ignored; invalid dates give NULL.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_SHAPE), head.try_cast("date"))


def weekday_number(date_col) -> Column:
    """ISO weekday of a date: 1 for Monday through 7 for Sunday."""
    return F.weekday(_col(date_col)) + F.lit(1)


def weekday_name(date_col) -> Column:
    """English weekday name of a date, independent of locale and time zone."""
    d = _col(date_col)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # The explicit NULL guard matters: without it a NULL date can come back
    # as the last name of the array.
    return F.when(d.isNotNull(), F.element_at(names, weekday_number(d)))


def hour_start(ts_col) -> Column:
    """Start of the clock hour holding a zone-free timestamp.

    Built from the timestamp's own fields, so 02:30 on a daylight-saving day
    stays in hour 2 whatever the session time zone."""
    t = _col(ts_col)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def char_length(c) -> Column:
    """Number of Unicode code points; an emoji counts as one."""
    return F.char_length(_col(c))
