"""Row numbers, running sums, lag/lead and exact quantiles without a single-partition window.

A window processes each group in one task, which does not scale to a whole fact table or to a
customer with a third of its rows. Instead, rows are range-partitioned into evenly sized partitions
(*slices*). Each partition is processed independently and then corrected with aggregates from the
others. Only groups that span a partition boundary need a correction, so there are at most two per
partition, which makes them safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from salesmart.operators.joins import join_null_safe
from salesmart.sources.scratch import materialize

_SLICE, _ORDINAL = "_slice", "_ordinal"


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID and a consecutive ordinal within it.

    The input partition ID breaks ties, so large runs of identical rows are still distributed. The
    result is materialized because range boundaries are sampled and must not change between reads.
    """
    sort_keys = [*order_by, "_input"]
    tagged = rows.withColumn("_input", spark_partition_id())
    partitioned = (
        tagged.repartitionByRange(slices, *sort_keys)
        if slices
        else tagged.repartitionByRange(*sort_keys)
    )
    return materialize(
        partitioned.sortWithinPartitions(*sort_keys)
        .withColumns(
            {_SLICE: spark_partition_id(), _ORDINAL: monotonically_increasing_id()}
        )
        .drop("_input")
    )


def add_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    slices: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys starting at ``after + 1``.

    Rows that tie on ``order_by`` get consecutive keys, so the result is deterministic as long as
    only exact duplicates tie. The rows are shuffled once.

    Set ``slices`` to a fixed partition count if the input can contain duplicates. Otherwise Spark
    coalesces partitions by compressed size, and duplicates compress to almost nothing.
    """
    partitioned = _range_partition_and_sort(rows, order_by, slices)
    cumulative_count = F.sum("rows").over(Window.orderBy(_SLICE))
    offsets = (
        partitioned.groupBy(_SLICE)
        .agg(count("*").alias("rows"), F.max(_ORDINAL).alias("last_ordinal"))
        .select(_SLICE, (cumulative_count - col("last_ordinal")).alias("_shift"))
    )
    key = col(_ORDINAL) + col("_shift") + after
    return partitioned.join(broadcast(offsets), _SLICE).select(
        key.alias(key_col), *rows.columns
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups of any size.

    Create an instance with ``of``, chain operations, then read the result from ``rows``.
    """

    sliced: DataFrame
    group_by: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        return cls(
            _range_partition_and_sort(rows, [*group_by, *order_by]), tuple(group_by)
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _ORDINAL)

    def running_sums(self, **amounts: Column) -> OrderedGroups:
        """Add ``<name>``, the group's running sum, and ``<name>_total``, the group's total.

        The amounts must not be null.
        """
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_aggs = {}
        correction_cols = {}
        output_cols = {}
        for name, amount in amounts.items():
            partial_col = f"_piece_{name}"
            offset_col = f"_before_{name}"
            total_col = f"_whole_{name}"
            partial_aggs[partial_col] = F.sum(amount)
            correction_cols[offset_col] = F.sum(partial_col).over(preceding_window)
            correction_cols[total_col] = F.sum(partial_col).over(
                _with_unbounded_frame(self._across)
            )
            output_cols[name] = F.sum(amount).over(running_window) + coalesce(
                offset_col, lit(0)
            )
            output_cols[f"{name}_total"] = coalesce(
                total_col, F.sum(amount).over(_with_unbounded_frame(self._within))
            )
        return self._stitch(partial_aggs, correction_cols, output_cols)

    def neighbours(self, *columns: str) -> OrderedGroups:
        """Add ``previous_<column>`` (lag) and ``next_<column>`` (lead), null at group boundaries.

        The input columns must not be null.
        """
        partial_aggs = {}
        correction_cols = {}
        output_cols = {}
        for name in columns:
            for direction, boundary_agg, offset_fn in (
                ("previous", max_by, lag),
                ("next", min_by, lead),
            ):
                boundary_col = f"_edge_{direction}_{name}"
                adjacent_col = f"_beyond_{direction}_{name}"
                partial_aggs[boundary_col] = boundary_agg(name, _ORDINAL)
                correction_cols[adjacent_col] = offset_fn(boundary_col).over(
                    self._across
                )
                output_cols[f"{direction}_{name}"] = coalesce(
                    offset_fn(name).over(self._within), adjacent_col
                )
        return self._stitch(partial_aggs, correction_cols, output_cols)

    @property
    def _piece(self) -> list[str]:
        """The key columns that identify one group's rows within one partition."""
        return [_SLICE, *self.group_by]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(_ORDINAL)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(_SLICE)

    def _stitch(
        self,
        partial_aggs: Mapping[str, Column],
        correction_cols: Mapping[str, Column],
        output_cols: Mapping[str, Column],
    ) -> OrderedGroups:
        """Derive cross-partition corrections from partial aggregates, then add ``output_cols``."""
        corrections = (
            self.sliced.groupBy(*self._piece)
            .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
            .withColumns(
                {
                    **correction_cols,
                    "_pieces": count("*").over(_with_unbounded_frame(self._across)),
                }
            )
            .filter(col("_pieces") > 1)
            .select(*self._piece, *correction_cols)
        )
        joined = join_null_safe(
            self.sliced, broadcast(corrections), self._piece, "left"
        )
        return OrderedGroups(
            joined.withColumns(output_cols).drop(*correction_cols), self.group_by
        )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def exact_quantiles(
    rows: DataFrame, group_by: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's non-null count (``values``) and exact quantiles.

    Each result is the value at position ``ceil(quantile * values)``, without interpolation. Nulls
    are excluded, and equal values are pre-aggregated before the sort.
    """
    counts = rows.dropna(subset=[value]).groupBy(*group_by, value).count()
    cumulative_counts = (
        OrderedGroups.of(counts, group_by, [value]).running_sums(seen=col("count")).rows
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_quantile = (
            col("seen") * quantile.denominator >= col("seen_total") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(value)))

    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("count").alias("values"),
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def first_n_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number as ``position``.

    Spark plans this as a window group limit that each task applies before the shuffle, so a hot
    key shuffles at most ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return first_n_per_key(rows, key_cols, order_by, 1).drop("position")
