"""Date helpers: strict parsing, whole-year and fractional ages."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.refdata import ISO_DATE_PATTERN


def col_or_date(value: Column | str | date) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, date):
        return F.lit(value)
    return F.col(value)


def parse_iso_date(c: Column | str) -> Column:
    """Text in exactly ``yyyy-MM-dd`` form as a date; anything else is null.

    The shape is checked first so that loose forms such as ``2026-3-5`` or
    ``03/05/2026`` never parse, and impossible days (``2026-02-30``) give null
    instead of an error under ANSI mode.
    """
    c = col_or_date(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def whole_years(born: Column | str | date, at: Column | str | date) -> Column:
    """Completed years from ``born`` to ``at``.

    One less when the birthday has not come yet in the year of ``at``; a
    29 February birthday counts as reached on 1 March.
    """
    b = col_or_date(born)
    a = col_or_date(at)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast(
        "int"
    )


def fractional_age(born: Column | str | date, at: Column | str | date) -> Column:
    """Age as days / 365.25, rounded to one decimal."""
    return F.round(F.datediff(col_or_date(at), col_or_date(born)) / F.lit(365.25), 1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_or_date(c), "month")


def add_months(day: date, months: int) -> date:
    """The same day of another month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
