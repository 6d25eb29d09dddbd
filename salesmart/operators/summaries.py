"""Compute multiple statistics in a single table scan and return them as rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, isnull, lit, struct, xxhash64


def summarize(
    df: DataFrame, summaries: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Return one row per summary, each a mapping of column names to aggregates or constants.

    All aggregates share one scan, and the rows are returned even if the input is empty.
    """
    structs = array(*map(as_struct, summaries))
    return df.agg(structs.alias("summaries")).select(inline("summaries"))


def as_struct(summary: Mapping[str, Column | str | int]) -> Column:
    return struct(*(lit(value).alias(name) for name, value in summary.items()))


def row_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values and null positions into a decimal that can be summed without overflow."""
    null_flags = [isnull(name).cast("int") for name in columns]
    return xxhash64(*columns, *null_flags).cast("decimal(20,0)")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
