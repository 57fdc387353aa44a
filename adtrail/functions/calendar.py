"""Calendar labels as the dashboard prints them, and whole elapsed days.

The labels follow the dashboard's formatting: lower-case English weekday and
capitalised English month, each right-padded with spaces to 9 characters, and
the week of the month in which days 1-7 are week 1. They are computed from the
calendar date alone; Spark formats names in English whatever the JVM locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(ts: Column | str) -> Column:
    """The calendar day of a timestamp or date as ``yyyy-MM-dd`` text; null stays null."""
    return F.to_date(_col(ts)).cast("string")


def weekday_label(ts: Column | str) -> Column:
    """Lower-case English weekday padded to 9 characters, e.g. ``'monday   '``."""
    return F.rpad(F.lower(F.date_format(F.to_date(_col(ts)), "EEEE")), LABEL_WIDTH, " ")


def week_of_month(ts: Column | str) -> Column:
    """Week of the month as text: days 1-7 give ``'1'``, days 29-31 give ``'5'``."""
    day = F.to_date(_col(ts))
    return (F.floor((F.dayofmonth(day) - 1) / 7) + 1).cast("string")


def month_label(ts: Column | str) -> Column:
    """Capitalised English month padded to 9 characters, e.g. ``'June     '``."""
    return F.rpad(F.date_format(F.to_date(_col(ts)), "MMMM"), LABEL_WIDTH, " ")


def month_text(ts: Column | str) -> Column:
    """The month of a timestamp as ``yyyy-MM`` text."""
    return F.substring(day_text(ts), 1, 7)


def _micros_of_day(ts: Column) -> Column:
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def instant_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to a timestamp without zone, in any session time zone."""
    t = _col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01")).cast("long") * 86_400_000_000 + _micros_of_day(t)


def day_fraction(ts: Column | str) -> Column:
    """The part of its day that has passed at ``ts``, from 0 to below 1."""
    return _micros_of_day(_col(ts)) / 86_400_000_000


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Completed 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 two dates later is 1).

    Computed from calendar days and time of day, so the session time zone (and
    its daylight-saving gaps) cannot shift a timestamp without zone.
    """
    s, e = _col(start), _col(end)
    elapsed = (F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 86_400_000_000
               + _micros_of_day(e) - _micros_of_day(s))
    day = F.lit(86_400_000_000)
    # Floor division in whole numbers: elapsed minus its remainder divides exactly.
    return ((elapsed - F.pmod(elapsed, day)) / day).cast("bigint")
