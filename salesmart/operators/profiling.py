"""Data profiling for inspecting an extract before it is cleaned or loaded.

The operators take column names, so they work on any table. Results are exact; nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from salesmart.functions.money import MONEY, round_to_cents, ratio
from salesmart.functions.text import DECIMAL_PATTERN, empty_to_null, is_full_match
from salesmart.operators.joins import union_all
from salesmart.operators.summaries import sum_or_zero, summarize
from salesmart.schema import SOURCE_AMOUNT, TEXT

# Types that can be inferred from strings, from narrowest to widest.
_INFERRED_TYPES = ["empty", "integer", "decimal", "text"]


def missing_to_null(df: DataFrame, column: str) -> Column:
    """Return ``column`` with empty strings and NaNs replaced by null."""
    data_type = df.schema[column].dataType
    value = col(column)
    if data_type == TEXT:
        return empty_to_null(value)
    if isinstance(data_type, FloatType | DoubleType):
        return when(~isnan(value), value)
    return value


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name and declared type without reading any data."""
    columns = [
        {"position": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return summarize(df.limit(0), columns)


def preview(df: DataFrame, order_by: Column | str = "row_id", n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, in source order by default."""
    return df.orderBy(order_by).limit(n)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's narrowest inferred type, missing value count and maximum length."""
    string_df = df.select(
        *(missing_to_null(df, name).cast("string").alias(name) for name in df.columns)
    )

    def infer_type(value: Column) -> Column:
        numeric_index = when(value.contains("."), 2).otherwise(1)
        type_index = when(is_full_match(value, DECIMAL_PATTERN), numeric_index).when(
            value.isNotNull(), 3
        )
        return lit(_INFERRED_TYPES)[coalesce(F.max(type_index), lit(0))]

    column_stats = [
        {
            "position": position,
            "column_name": name,
            "inferred_type": infer_type(col(name)),
            "row_count": count("*"),
            "missing": count("*") - count(name),
            "max_length": F.max(F.length(name)),
        }
        for position, name in enumerate(df.columns, start=1)
    ]
    return summarize(string_df, column_stats)


def null_counts(df: DataFrame) -> DataFrame:
    """Count missing values per column, in descending order. Complete columns are listed with 0."""
    column_stats = [
        {"column_name": name, "missing": count_if(missing_to_null(df, name).isNull())}
        for name in df.columns
    ]
    return summarize(df, column_stats).orderBy(desc("missing"), "column_name")


def max_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's maximum length in characters, for sizing warehouse columns."""
    column_stats = [
        {"column_name": name, "max_length": F.max(F.length(name))} for name in columns
    ]
    return summarize(df, column_stats)


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Count rows per code length, most frequent first. Short codes indicate lost leading zeros."""
    return (
        df.groupBy(F.length(col(column).cast("string")).alias("code_length"))
        .agg(count("*").alias("lines"))
        .orderBy(desc("lines"), "code_length")
    )


def length_examples(
    df: DataFrame, column: str, length: int, show: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the first ``n`` distinct ``show`` combinations where ``column`` has this length."""
    return (
        df.filter(F.length(col(column).cast("string")) == length)
        .groupBy(*show)
        .agg(F.min("row_id").alias("first_row_id"))
        .orderBy("first_row_id")
        .limit(n)
    )


def duplicate_row_count(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count duplicates on ``columns`` (default: all).

    Three identical rows give 1 duplicated group, 3 rows in groups and 2 surplus rows.
    """
    group_size = col("_copies")
    return (
        df.groupBy(*(columns or df.columns))
        .agg(count("*").alias("_copies"))
        .filter(group_size > 1)
        .agg(
            count("*").alias("duplicated_groups"),
            sum_or_zero(group_size).alias("rows_in_groups"),
            sum_or_zero(group_size - 1).alias("surplus_rows"),
        )
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count exact duplicates, and duplicates ignoring ``row_id`` to catch re-entered lines."""
    scopes = {"all_columns": lines, "without_row_id": lines.drop("row_id")}
    return union_all(
        duplicate_row_count(df).select(lit(scope).alias("scope"), "*")
        for scope, df in scopes.items()
    )


def dependency_violations(
    df: DataFrame, dependencies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each functional dependency, count the keys that map to more than one value.

    Missing keys and missing values are ignored.
    """

    def count_violations(key: str, value_cols: Sequence[str]) -> DataFrame:
        conflict_flags = (
            df.select(
                *(missing_to_null(df, name).alias(name) for name in (key, *value_cols))
            )
            .dropna(subset=[key])
            .distinct()
            .groupBy(key)
            .agg(*((F.min(name) != F.max(name)).alias(name) for name in value_cols))
        )
        dependency_stats = [
            {
                "key_column": key,
                "value_column": name,
                "key_count": count("*"),
                "violating_keys": count_if(name),
            }
            for name in value_cols
        ]
        return summarize(conflict_flags, dependency_stats)

    return union_all(
        count_violations(key, value_cols) for key, value_cols in dependencies.items()
    )


def dependency_examples(df: DataFrame, key: str, value: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` key-value pairs for keys with several values, plus ``value_count``."""
    pairs = df.filter(isnotnull(key) & isnotnull(value)).select(key, value).distinct()
    violating_keys = (
        pairs.groupBy(key)
        .agg(count("*").alias("value_count"))
        .filter(col("value_count") > 1)
        .orderBy(key)
        .limit(n)
    )
    return pairs.join(broadcast(violating_keys), key).orderBy(key, value).limit(n)


def _date_range_aggs(column: str) -> list[Column]:
    return [
        F.min(column).alias(f"first_{column}"),
        F.max(column).alias(f"last_{column}"),
    ]


def _grain_aggs(key: str) -> list[Column]:
    line_count = count("*")
    order_count = count_distinct(key)
    return [
        line_count.alias("lines"),
        order_count.alias("orders"),
        ratio(line_count, order_count).alias("lines_per_order"),
    ]


def _control_total(column: str) -> Column:
    return round_to_cents(F.sum(column)).cast(MONEY).alias("control_total")


def date_range(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Return the earliest and latest dates in ``column``."""
    return df.agg(*_date_range_aggs(column))


def grain_profile(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the line count, distinct order count and average lines per order."""
    return df.agg(*_grain_aggs(key))


def control_total(df: DataFrame, column: str = "sales") -> DataFrame:
    """Sum source revenue and round once, unlike the warehouse, which rounds before summing."""
    return df.agg(_control_total(column))


def extract_summary(lines: DataFrame) -> DataFrame:
    """Compute an extract's grain, date range and control total in a single pass."""
    return lines.agg(
        *_grain_aggs("order_id"),
        *_date_range_aggs("order_date"),
        _control_total("sales"),
    )


def column_domains(
    df: DataFrame, categorical_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Return distinct and null counts per column, plus the minimum and maximum of each measure.

    Multiple distinct aggregates expand each row once per column. Categorical columns have few
    combinations, so they are pre-aggregated together; each measure gets its own single-column scan.
    """

    def build_column_stats(name: str) -> dict:
        numeric_value = (col(name) if name in measure_cols else lit(None)).cast(
            SOURCE_AMOUNT
        )
        return {
            "column_name": name,
            "distinct_values": count_distinct(name),
            "null_values": sum_or_zero(when(isnull(name), col("_rows"))),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return union_all(
        summarize(
            df.groupBy(*group_cols).agg(count("*").alias("_rows")),
            [*map(build_column_stats, group_cols)],
        )
        for group_cols in (categorical_cols, *([name] for name in measure_cols))
        if group_cols
    )
