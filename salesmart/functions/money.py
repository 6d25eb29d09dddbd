"""Exact decimal sums and ratios. Rounding is always HALF_UP (ties round away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
AMOUNT = DecimalType(38, 4)
_OPERAND_TYPE = DecimalType(32, 4)


def round_to_cents(value: Column | str) -> Column:
    """Round an amount to two decimal places, the scale stored in the warehouse."""
    return F.round(value, 2)


def money_sum(value: Column | str) -> Column:
    """Sum amounts as ``MONEY``; return null if there are no non-null values."""
    return F.sum(value).cast(MONEY)


def total(value: Column | str, data_type: DecimalType = AMOUNT) -> Column:
    """Sum nullable amounts; return 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def ratio(
    numerator: Column, denominator: Column, places: int = 2, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded once, or null if the denominator is 0.

    Spark reduces the scale to six when dividing high-precision decimals, so rounding its result
    would cause double rounding. Instead, the quotient is truncated exactly to ``places + 1``
    decimals, which is all that rounding needs. Operands may have up to four decimal places.
    """
    multiplier = 10 ** (places + 1)
    scaled = numerator.cast(_OPERAND_TYPE) * (factor * multiplier)
    divisor = nullif(denominator.cast(_OPERAND_TYPE), lit(0).cast(_OPERAND_TYPE))
    truncated = (scaled - scaled % divisor) / divisor
    return F.round(truncated / multiplier, places).cast(DecimalType(38, places))


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(numerator, denominator, places, factor=100)


def growth_pct(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is null or 0."""
    return percent(value - base, base)
