"""Streaming aggregations over the change feed.

Spark keeps each aggregate in its state store and emits the groups updated by each batch. These are
upserted into a table, rewriting only the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    min_by,
    sequence,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import total
from salesmart.operators.ordering import first_n_per_key
from salesmart.operators.reports import filter_top_n_by_revenue
from salesmart.sources.releases import Draft, hash_bucket
from salesmart.sources.scratch import materialize
from salesmart.streaming.feeds import deduplicated_inserts, deduplicate_changes
from salesmart.streaming.sink import start_release_sink, resolve_bucket_count

DAILY_REVENUE = "daily_revenue"
WINDOW_REVENUE = "window_revenue"
TOP_PRODUCTS = "top_products"
PRODUCT_NAMES = "product_names"
PRODUCT_CONFLICTS = "product_conflicts"

# Category cardinality is low, so hash collisions are rare with this many buckets.
_CATEGORY_BUCKETS = 256


def track_daily_revenue(
    changes: DataFrame,
    root: str,
    grace_period: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain on-time and late revenue of inserted lines per day and region.

    The cutoff is ``grace_period`` after the end of the day. Lateness is based on ``sent_at``
    rather than processing time, so reruns are deterministic.
    """
    day = to_date("changed_at")
    is_late = col("sent_at") >= date_add(day, 1).cast("timestamp_ntz") + grace_period
    daily_revenue = (
        deduplicated_inserts(changes, "changed_at", "sent_at", "region", "sales")
        .groupBy(day.alias("sales_day"), "region")
        .agg(
            count("*").alias("lines"),
            count_if(is_late).alias("late_lines"),
            total(when(~is_late, col("sales"))).alias("on_time_revenue"),
            total(when(is_late, col("sales"))).alias("late_revenue"),
        )
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(
            DAILY_REVENUE, batch_df, ["sales_day", "region"], year("sales_day")
        )

    return start_release_sink(
        daily_revenue, root, upsert_batch, every, output_mode="update"
    )


def track_top_products(
    changes: DataFrame, root: str, days: int = 7, n: int = 3, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ``n`` product names by revenue per category and sliding window.

    Windows are ``days`` days long and start every midnight. A batch rewrites and ranks only the
    windows and categories it affects.
    """
    day = to_date("changed_at")
    key_cols = ["window_start", "category", "product_name"]
    window_revenue = (
        deduplicated_inserts(changes, "changed_at", "category", "product_name", "sales")
        .dropna()
        .withColumn("window_start", explode(sequence(date_sub(day, days - 1), day)))
        .groupBy(*key_cols)
        .agg(total("sales").alias("revenue"))
    )
    partition_expr = concat_ws(
        "_", "window_start", hash_bucket("category", _CATEGORY_BUCKETS)
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        partitions = draft.upsert(WINDOW_REVENUE, batch_df, key_cols, partition_expr)
        ranked = filter_top_n_by_revenue(
            draft.read(WINDOW_REVENUE, partitions), ["window_start", "category"], n
        )
        draft.replace_parts(TOP_PRODUCTS, ranked, partition_expr, partitions)

    return start_release_sink(
        window_revenue, root, upsert_batch, every, output_mode="update"
    )


def _find_product_conflicts(names: DataFrame) -> DataFrame:
    first_change_id = col("first_change_id")
    second_names = first_n_per_key(names, ["product_id"], [first_change_id], 2).filter(
        col("position") == 2
    )
    products = names.groupBy("product_id").agg(
        min_by("product_name", first_change_id).alias("first_name"),
        count("*").alias("name_count"),
        (F.sum("changes") - min_by("changes", first_change_id)).alias(
            "conflicting_changes"
        ),
    )
    conflicts = second_names.select(
        "product_id", first_change_id.alias("first_conflict_id")
    )
    return products.join(conflicts, "product_id")


def watch_product_names(
    changes: DataFrame, root: str, buckets: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each product ID that appears in the feed with more than one name.

    A batch recomputes alerts only for the products it contains, and rewrites only their buckets.
    """
    key_cols = ["product_id", "product_name"]
    names = (
        deduplicate_changes(changes.dropna(subset=key_cols), *key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("changes"), F.min("change_id").alias("first_change_id"))
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        bucket = hash_bucket("product_id", resolve_bucket_count(draft, buckets))
        partitions = draft.upsert(PRODUCT_NAMES, batch_df, key_cols, bucket)
        affected = draft.read(PRODUCT_NAMES, partitions).join(
            batch_df, "product_id", "left_semi"
        )
        draft.upsert(
            PRODUCT_CONFLICTS,
            materialize(_find_product_conflicts(affected)),
            ["product_id"],
            bucket,
        )

    return start_release_sink(names, root, upsert_batch, every, output_mode="update")
