"""String column expressions: null handling, padding and strict number parsing."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, IntegralType

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace and placeholders such as ``N/A``."""
    return when(text != "", text)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad a string with zeros. Unlike plain ``lpad``, this never truncates longer values."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain number; return null for ``$5``, ``1,200``, ``1e3``, ``NaN`` or on overflow."""
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def fail_on_invalid_cast(converted: Column, original: Column, col_name: str) -> Column:
    """Return ``converted``, failing the job if the cast turned a non-null value into null."""
    message = concat(lit(f"bad value in {col_name}: "), original.cast("string"))
    return when(original.isNotNull(), coalesce(converted, raise_error(message)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = (when(condition, name) for name, condition in conditions.items())
    return nullif(concat_ws(",", *names), lit(""))
