"""Calendar attributes for the date dimension and the monthly models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sheet dates: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = "d/M/yyyy"


def parse_day_first(c: Column) -> Column:
    """Read ``5/3/2020`` or ``05/03/2020`` as 5 March 2020; anything else is NULL."""
    return F.try_to_date(c, DAY_FIRST_PATTERN)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive integer per calendar quarter, so the previous quarter is index - 1."""
    return year * 4 + quarter - 1


def weekday_from_sunday(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(d) - 1



def calendar_columns(d: Column) -> dict[str, Column]:
    """The attributes of one calendar day, in the date dimension's column order."""
    quarter = F.quarter(d)
    weekday = weekday_from_sunday(d)
    return {
        "year": F.year(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMM"),
        "quarter_number": quarter,
        "quarter_name": F.concat(F.lit("Q"), quarter.cast("string")),
        "day_of_week": weekday,
        "day_name": F.date_format(d, "EEE"),
        "day_of_year": F.dayofyear(d),
        "first_day_of_month": month_start(d),
        "first_day_of_quarter": quarter_start(d),
        "first_day_of_year": year_start(d),
        "is_weekend": weekday.isin(0, 6),
    }
