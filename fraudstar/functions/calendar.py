"""Parsing delivered times and dates, and calendar attributes.

Delivered transaction times are ``y-M-d H:m:s`` text: a four-digit year, the other fields one or
two digits, one space, and a real calendar date.  Anything else (``T`` separators, 29 February in
a common year, hour 24) is invalid and parses to NULL.  Times carry no zone, so they become
``timestamp_ntz`` values: no session time zone or daylight-saving rule can move them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANS_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# English day names in the order of Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trans_time(text: str | Column) -> Column:
    """``y-M-d H:m:s`` text as ``timestamp_ntz``; NULL when NULL or invalid.

    The shape check enforces the pattern (four-digit year, one- or two-digit fields, one
    space); Spark's string-to-``timestamp_ntz`` cast then checks the calendar (no 29 February
    in a common year, no hour 24, no second 60) and involves no time zone.
    """
    t = _col(text)
    return F.when(t.rlike(TRANS_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def parse_ymd(text: str | Column) -> Column:
    """``y-M-d`` text as a date; NULL when NULL or not a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DATE_SHAPE), t.try_cast("date"))


def weekday_name(ts: str | Column) -> Column:
    """English day name, ``Monday`` ... ``Sunday``."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(ts)))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.dayofweek(_col(ts)).isin(1, 7).cast("int")


def age_on(birth: str | Column, as_of: str | Column) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The year difference, less one while ``as_of``'s (month, day) precedes the birthday's: born
    2000-02-29 is 24 on 2025-02-28 and 25 on 2025-03-01.
    """
    b, a = _col(birth), _col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def calendar_columns(ts: str | Column) -> list[Column]:
    """The date dimension's calendar attributes of a transaction time."""
    t = _col(ts)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        weekday_name(t).alias("weekday"),
        is_weekend(t).alias("is_weekend"),
    ]
