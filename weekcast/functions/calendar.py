"""Calendar expressions on the week start date and the stored (year, week) pair.

``(year, weekofyear)`` is a key, not a time order: early-January weeks can carry ISO
week 52/53 and late-December weeks ISO week 1. Time order always comes from the date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed periods of the cyclical encodings: weeks per year, months, days per month, quarters.
PERIODS = {"week": 52, "month": 12, "day": 31, "quarter": 4}

# Season labels for right-closed three-month bins (0,3], (3,6], (6,9], (9,12] of the month.
SEASONS = ["spring", "summer", "autumn", "winter"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(date) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0), quarter and ISO week of a date."""
    d = _c(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": F.weekday(d),
        "quarter": F.quarter(d),
        "iso_week": F.weekofyear(d),
    }


def year_week_to_date(year, week) -> Column:
    """Monday of week W of year Y, where week 1 starts on the first Sunday of the year.

    Equals (first Sunday on or after Y-01-01) + 7(W-1) + 1 days. It does not invert the
    ISO week: (2010, 53) gives 2011-01-03.
    """
    y, w = _c(year), _c(week)
    first_sunday = F.next_day(F.date_sub(F.make_date(y, F.lit(1), F.lit(1)), 1), "Sun")
    return F.date_add(first_sunday, (w - 1) * 7 + 1)


def year_week_text(year, week) -> Column:
    """'YYYY-WW' with the week zero-padded to two digits."""
    return F.concat(_c(year).cast("string"), F.lit("-"), F.lpad(_c(week).cast("string"), 2, "0"))


def fractional_year(year, week, weeks_per_year: int = 52) -> Column:
    """year + week / 52: a continuous time coordinate from the stored pair."""
    return _c(year).cast("double") + _c(week).cast("double") / weeks_per_year


def cyclical(value, period) -> tuple[Column, Column]:
    """sin and cos of 2 pi value / period."""
    p = period if isinstance(period, Column) else F.lit(float(period))
    a = F.lit(2 * math.pi) * _c(value).cast("double") / p
    return F.sin(a), F.cos(a)


def season(month) -> Column:
    """Season label of a month in right-closed three-month bins (January-March is spring)."""
    m = _c(month)
    return (
        F.when((m > 0) & (m <= 3), F.lit(SEASONS[0]))
        .when((m > 3) & (m <= 6), F.lit(SEASONS[1]))
        .when((m > 6) & (m <= 9), F.lit(SEASONS[2]))
        .when((m > 9) & (m <= 12), F.lit(SEASONS[3]))
    )


def quarter_from_week(week) -> Column:
    """floor((week mod 52) / 13) + 1 from the stored week number."""
    return (F.floor(F.pmod(_c(week), F.lit(52)) / 13) + 1).cast("int")


def one_hot(value, levels, prefix: str) -> dict[str, Column]:
    """One 0/1 column per declared level; a value outside the list gives all zeros."""
    v = _c(value)
    return {f"{prefix}{lvl}": F.coalesce((v == F.lit(lvl)).cast("int"), F.lit(0)) for lvl in levels}
