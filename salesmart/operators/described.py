"""Facts enriched with dimension attributes once and shared by the reports that group by them.

Each report joins only a subset of the dimensions. A fact that matches zero or several rows of a
dimension must count exactly once in reports that do not use that dimension. The dimensions are
therefore left-joined with a *match number* (a row number per key), and each report filters to the
rows that its own inner joins would produce.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
)

from salesmart.operators.joins import salted_join, splittable
from salesmart.schema import FACT_SALES, FOREIGN_KEYS, Star
from salesmart.sources.scratch import materialize

_ATTRIBUTES = {
    "date_id": ("year", "month", "month_name"),
    "region_id": ("region",),
    "product_id": ("category",),
    "customer_id": ("segment",),
}
_MATCH_COLUMNS = {key: f"{key}_match" for key in _ATTRIBUTES}
_MEASURES = ("sales_amount", "profit")


def _select_dimension(star: Star, key: str) -> DataFrame:
    match_number = row_number().over(Window.partitionBy(key).orderBy(*_ATTRIBUTES[key]))
    return star.table(FOREIGN_KEYS[key]).select(
        key, *_ATTRIBUTES[key], match_number.alias(_MATCH_COLUMNS[key])
    )


def _join_dimensions(df: DataFrame, star: Star, *keys: str) -> DataFrame:
    for key in keys:
        df = df.join(splittable(_select_dimension(star, key)), key, "left").drop(key)
    return df


def _filter_matched(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key, match_col in _MATCH_COLUMNS.items():
        df = df.filter(
            isnotnull(match_col) if key in keys else coalesce(match_col, lit(1)) == 1
        )
    return df


@dataclass(frozen=True)
class DescribedFacts:
    """Materialized ``lines`` with month, region, category and segment, and their grouped ``sums``."""

    lines: DataFrame
    sums: DataFrame

    @classmethod
    def of(cls, star: Star) -> DescribedFacts:
        df = star.facts.select("order_id", *FOREIGN_KEYS, *_MEASURES)
        df = _join_dimensions(df, star, "product_id")
        # If the customer join shuffles, it co-locates the lines of most orders. Join the small
        # dimensions afterwards to keep their string columns out of the shuffle.
        df = salted_join(
            df,
            _select_dimension(star, "customer_id"),
            "customer_id",
            "left",
            star.facts,
        )
        lines = materialize(_join_dimensions(df, star, "region_id", "date_id"))
        grouped = lines.groupBy(*chain(*_ATTRIBUTES.values()), *_MATCH_COLUMNS.values())
        sums = grouped.agg(*(F.sum(name).alias(name) for name in _MEASURES))
        return cls(
            lines, materialize(sums.withColumn("sum_id", monotonically_increasing_id()))
        )

    def lines_with(self, *keys: str) -> DataFrame:
        """Return the fact rows that inner joins on only these foreign keys would produce."""
        return _filter_matched(self.lines, keys)

    def sums_with(self, *keys: str) -> DataFrame:
        """Return the pre-aggregated equivalent of ``lines_with`` for the same keys."""
        return _filter_matched(self.sums, keys)

    def summed_star(self, *keys: str) -> Star:
        """Return ``sums_with`` as a star schema, with separate dimension rows for each fact row."""
        sums = self.sums_with(*keys).select(
            "*", *(col("sum_id").alias(key) for key in keys)
        )
        tables = {
            FOREIGN_KEYS[key]: sums.select(key, *_ATTRIBUTES[key]) for key in keys
        }
        tables[FACT_SALES.name] = sums.select(*keys, *_MEASURES)
        return Star(lambda name: tables[name])
