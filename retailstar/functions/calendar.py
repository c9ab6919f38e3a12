"""Calendar attributes of the time dimension and the report labels.

The week number follows the warehouse's convention: weeks start on Monday,
week 1 is the first week with four or more days in the year, earlier days
are week 0, and the range is 0-53 within the calendar year (2017-01-01 is
week 0, 2019-12-30 week 53).  That is the ISO week, except that days which
ISO assigns to the neighbouring year become 0 or 53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday codes are 1 = Sunday to 7 = Saturday.  The warehouse's default
# weekend is codes 6 and 7, which are Friday and Saturday.
DEFAULT_WEEKEND_DAYS = (6, 7)
SATURDAY_SUNDAY = (7, 1)

# Month numbers of each season; December, January and February are Winter.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_year(ts: Column | str) -> Column:
    """Week 0-53 within the calendar year, Monday first, week 1 has four or more days."""
    t = _col(ts)
    iso_year = F.extract(F.lit("YEAROFWEEK"), t)
    return (F.when(iso_year < F.year(t), F.lit(0))
            .when(iso_year > F.year(t), F.lit(53))
            .otherwise(F.weekofyear(t))).cast("int")


def season(month: Column | str) -> Column:
    """Season label of a month number."""
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when(m.isin(*months), F.lit(name)) if expr is None
                else expr.when(m.isin(*months), F.lit(name)))
    return expr


def half_of_year(month: Column | str) -> Column:
    """1 for months 1-6, 2 for months 7-12."""
    return F.when(_col(month).between(1, 6), F.lit(1)).otherwise(F.lit(2))


def is_weekend(day_of_week: Column | str, weekend_days=DEFAULT_WEEKEND_DAYS) -> Column:
    """Whether a weekday code (1 = Sunday) counts as the weekend."""
    return _col(day_of_week).isin(*weekend_days)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Day, month, quarter, year, week and weekday code of a timestamp."""
    t = _col(ts)
    return {
        "day": F.dayofmonth(t),
        "month": F.month(t),
        "quarter": F.quarter(t),
        "year": F.year(t),
        "week": week_of_year(t),
        "day_of_week": F.dayofweek(t),
    }
