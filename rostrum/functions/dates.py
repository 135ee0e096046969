"""Parse free-text sitting dates into years, dates, eras and periods."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, regexp_extract, regexp_replace, when

from rostrum.functions.columns import ColumnOrName, as_column

Periods = Mapping[str, tuple[int, int]]

FIRST_YEAR = 1989
ERA_YEARS = 5

# Inclusive year ranges for the periods before and after the 2009 crisis.
CRISIS_PERIODS: Periods = {"before": (2000, 2008), "after": (2009, 2017)}


def sitting_year(date: ColumnOrName = "sitting_date") -> Column:
    """Extract the year from four trailing ASCII digits, or return null. Whitespace is not trimmed."""
    return regexp_extract(date, r"[0-9]{4}\z", 0).try_cast("int")


def sitting_day(date: ColumnOrName = "sitting_date") -> Column:
    """Parse a day/month/year string, returning null unless the entire string is a valid date."""
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    iso_date = when(
        as_column(date).rlike(pattern), regexp_replace(date, pattern, "$3-$2-$1")
    )
    return iso_date.try_cast("date")


def era_index(
    year: ColumnOrName, origin: int = FIRST_YEAR, width: int = ERA_YEARS
) -> Column:
    """Return the year's era index, which is 0 at ``origin`` and negative for earlier years."""
    return floor((as_column(year) - origin) / width).cast("int")


def era_start_year(
    year: ColumnOrName, origin: int = FIRST_YEAR, width: int = ERA_YEARS
) -> Column:
    """Return the first year of the era containing ``year``."""
    return era_index(year, origin, width) * width + origin


def period_for_year(year: ColumnOrName, periods: Periods = CRISIS_PERIODS) -> Column:
    """Return the name of the first period containing ``year``, or null if there is none."""
    year = as_column(year)
    return coalesce(
        *(when(year.between(*year_range), name) for name, year_range in periods.items())
    )
