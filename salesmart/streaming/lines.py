"""Maintain the current state of each order line and the net revenue of non-deleted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import MONEY, round_to_cents, total
from salesmart.operators.joins import union_all
from salesmart.plans.corrections import current_lines, merge_changes
from salesmart.sources.releases import Draft, open_release
from salesmart.streaming.sink import start_release_sink

NET_REVENUE = "net_revenue"


def track_lines(
    changes: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored lines, which can be read with ``current_lines``.

    The table retains each line's latest change, including tombstones, so late, duplicate and
    out-of-order changes are handled without streaming state.
    """
    return start_release_sink(changes, root, merge_changes, every)


def _signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select(
        "region",
        "category",
        lit(sign).alias("lines"),
        (round_to_cents("sales") * sign).alias("revenue"),
        (round_to_cents("profit") * sign).alias("profit"),
    )


def track_net_revenue(
    changes: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Extend ``track_lines`` to maintain line count, revenue and profit per region and category.

    Totals are updated incrementally by subtracting the old contents of the rewritten buckets and
    adding the new contents, so a batch never scans the rest of the table.
    """

    def update_totals(draft: Draft, batch_df: DataFrame) -> None:
        previous_release = open_release(draft.spark, root, draft.number - 1)
        changed_buckets = merge_changes(draft, batch_df)
        if NET_REVENUE in previous_release.tables:
            contributions = [
                previous_release.read(NET_REVENUE),
                _signed_deltas(current_lines(previous_release, changed_buckets), -1),
                _signed_deltas(current_lines(draft, changed_buckets), +1),
            ]
        else:
            contributions = [_signed_deltas(current_lines(draft), +1)]
        totals = (
            union_all(contributions)
            .groupBy("region", "category")
            .agg(
                F.sum("lines").alias("lines"),
                *(total(name, MONEY).alias(name) for name in ("revenue", "profit")),
            )
        )
        draft.replace({NET_REVENUE: totals.filter(col("lines") > 0)})

    return start_release_sink(changes, root, update_totals, every)
