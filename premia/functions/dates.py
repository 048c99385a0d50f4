"""Date parsing and calendar arithmetic as native Column expressions.

All parsers are strict and never raise: text that is not a real calendar date
in the expected layout gives NULL, so one bad delivery line cannot abort a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with optional zero padding, as in renewal deliveries ("3/7/2016", "03/07/2016").
_DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Day-Mon-yy as in the contract register ("08-Aug-13", "08-AUG-13").
_MON_YY_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"
# Days per average Gregorian month, used to turn a period into whole months.
DAYS_PER_MONTH = 30.436875


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_dmy(c: Column | str) -> Column:
    """Day/month/year text to a date; NULL for impossible or malformed text."""
    c = _col(c)
    return F.when(c.rlike(_DMY_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def parse_date_mdy(c: Column | str) -> Column:
    """Month/day/year text (the quote form's layout) to a date; NULL when invalid."""
    c = _col(c)
    return F.when(c.rlike(_DMY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def parse_date_mon_yy(c: Column | str) -> Column:
    """Day-Mon-yy text to a date, month name in any case.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "d-MMM-yy")
    shifted = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(c.rlike(_MON_YY_SHAPE), shifted)


def year_diff(later: Column | str, earlier: Column | str) -> Column:
    """Difference of calendar year numbers (not elapsed time)."""
    return F.year(_col(later)) - F.year(_col(earlier))


def duration_months(begin: Column | str, end: Column | str) -> Column:
    """Whole months between two dates: days / 30.436875, rounded half to even."""
    days = F.datediff(_col(end), _col(begin))
    return F.bround(days / F.lit(DAYS_PER_MONTH), 0).cast("int")


def season(month: Column | str) -> Column:
    """Meteorological season of a month number; anything else (NULL too) is Winter."""
    m = _col(month)
    return (
        F.when(m.between(3, 5), "Spring")
        .when(m.between(6, 8), "Summer")
        .when(m.between(9, 11), "Autumn")
        .otherwise("Winter")
    )


def shift_and_format_date(c: Column | str, years: int) -> Column:
    """Add whole calendar years and print month-first (MM/dd/yyyy)."""
    return F.date_format(F.add_months(_col(c), 12 * years), "MM/dd/yyyy")
