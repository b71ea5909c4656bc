"""Column functions for months and calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.rules import MONTH_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yearmonth(date: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def picked_yearmonth(month_name: Column | str, year: Column | str) -> Column:
    """'YYYY-MM' from a form's month name (JAN..DEC) and year text."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month_name))
    return F.when(
        pos > 0, F.concat_ws("-", F.trim(_col(year)), F.lpad(pos.cast("string"), 2, "0"))
    )


def month_first_day(ym: Column | str) -> Column:
    """First day of a 'YYYY-MM' month."""
    return F.try_to_date(F.concat(_col(ym), F.lit("-01")), "yyyy-MM-dd")


def month_days(ym: Column | str) -> Column:
    """Array of every date of a 'YYYY-MM' month, first to last."""
    first = month_first_day(ym)
    return F.sequence(first, F.last_day(first))


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_weekday(date: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.dayofweek(_col(date)) + 5) % 7 + 1
