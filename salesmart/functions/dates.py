"""Strict date parsing and calendar attributes, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    quarter,
    regexp_replace,
    trunc,
    weekday,
    when,
    year,
)

from salesmart.functions.text import is_full_match

# Full English names, in calendar order; the week starts on Monday.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_SLASH_DATE_PATTERN = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME_PATTERN})?"


def slash_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date with optional zero padding; return null if invalid."""
    iso_text = regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2")
    return when(is_full_match(text, _SLASH_DATE_PATTERN), iso_text.try_cast("date"))


def iso_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, dropping the optional time; return null if invalid."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing month differences."""
    return year(date_col) * 12 + month(date_col) - 1


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attribute expressions, keyed by column name."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": lit(MONTH_NAMES)[month(date_col) - 1],
        "day": dayofmonth(date_col),
        "day_of_week": lit(DAY_NAMES)[weekday(date_col)],
        "is_weekend": weekday(date_col) >= DAY_NAMES.index("Saturday"),
    }
