"""Change data capture (CDC) for order lines. The highest ``change_id`` per line takes precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.dates import month_start
from salesmart.functions.money import total
from salesmart.operators.joins import splittable
from salesmart.operators.ordering import first_per_key
from salesmart.schema import DIM_CUSTOMER, LINE_COLUMNS, LONG
from salesmart.sources.scratch import materialize

# Runs of consecutive row ids are hashed into buckets. Each bucket is split into sub-buckets.
_ID_BITS_PER_RUN = 18
_NUM_BUCKETS = 4096
_SUB_BUCKET_BITS = 5
_COPIES_PER_SUB_BUCKET = 16


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to *versions*: the line columns, ``change_id`` and a ``deleted`` flag."""
    is_deleted = col("change_type") == "delete"
    return changes.select("change_id", is_deleted.alias("deleted"), *LINE_COLUMNS)


def lines_to_versions(lines: DataFrame) -> DataFrame:
    """Convert an extract to one baseline version per ``row_id``, which any change supersedes.

    Lines are shuffled once by ``repartition_by_sub_bucket`` and deduplicated within each
    sub-bucket. To limit skew, heavily duplicated lines are detected from ``row_id`` alone and
    deduplicated before that shuffle.
    """
    skewed_counts = (
        lines.groupBy("row_id").count().filter(col("count") > _COPIES_PER_SUB_BUCKET)
    )
    skewed_ids = materialize(skewed_counts.select("row_id"))
    if not skewed_ids.isEmpty():
        deduplicated = lines.join(skewed_ids, "row_id", "left_semi").distinct()
        lines = lines.join(skewed_ids, "row_id", "left_anti").unionByName(deduplicated)
    return first_per_key(
        repartition_by_sub_bucket(lines), ["lane", "row_id"], "row_id"
    ).select(
        lit(None).cast(LONG).alias("change_id"),
        lit(False).alias("deleted"),
        *LINE_COLUMNS
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each line's latest version, keeping tombstones so older changes cannot undo deletes."""
    return first_per_key(versions, ["row_id"], desc_nulls_last("change_id"))


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out deleted versions and drop the ``deleted`` flag."""
    return versions.filter(~col("deleted")).drop("deleted")


def line_bucket() -> Column:
    """Return a line's partition bucket. Nearby ids share one, as most changes affect recent lines."""
    return pmod(xxhash64(shiftright("row_id", _ID_BITS_PER_RUN)), lit(_NUM_BUCKETS))


def repartition_by_sub_bucket(versions: DataFrame) -> DataFrame:
    """Add the sub-bucket id as a ``lane`` column and repartition by it.

    This lets several tasks write each bucket while keeping the file count low.
    """
    num_sub_buckets = 2**_SUB_BUCKET_BITS
    sub_bucket = pmod(
        shiftright("row_id", _ID_BITS_PER_RUN - _SUB_BUCKET_BITS), lit(num_sub_buckets)
    )
    return versions.withColumn(
        "lane", line_bucket() * num_sub_buckets + sub_bucket
    ).repartition("lane")


def merge_versions(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the existing latest versions. The result is partitioned by sub-bucket.

    Existing lines are shuffled once. Changes are deduplicated first, so a sub-bucket holds at most
    two versions per ``row_id``, however often a line changes.
    """
    candidates = repartition_by_sub_bucket(
        existing.unionByName(get_latest_versions(changes_to_versions(changes)))
    )
    return first_per_key(
        candidates, ["lane", "row_id"], desc_nulls_last("change_id")
    ).drop("lane")


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to an extract. Unchanged lines are not deduplicated."""
    upserts = drop_tombstones(get_latest_versions(changes_to_versions(changes))).drop(
        "change_id"
    )
    changed_ids = splittable(changes.select("row_id").distinct())
    return lines.join(changed_ids, "row_id", "left_anti").unionByName(upserts)


def get_affected_dates(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new order dates of changed lines."""
    existing_dates = lines.groupBy("row_id").agg(
        F.min("order_date").alias("order_date")
    )
    old_dates = existing_dates.join(
        changes.select("row_id").distinct(), "row_id", "left_semi"
    )
    return old_dates.select("order_date").unionByName(changes.select("order_date"))


def monthly_product_summary(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by month and product, counting each ``row_id`` once."""
    return (
        lines.dropna(subset=["order_date", "product_id"])
        .select(
            "row_id",
            month_start("order_date").alias("month_start"),
            "product_id",
            "sales",
        )
        .distinct()
        .groupBy("month_start", "product_id")
        .agg(count("*").alias("lines"), total("sales").alias("revenue"))
    )


def merge_customers(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert each customer's latest complete version in ``lines`` into the dimension (SCD Type 1).

    ``action`` records the outcome: ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a
    customer with no complete version in ``lines``.
    """
    key, *attributes = DIM_CUSTOMER.names
    versions = (
        lines.dropna(subset=DIM_CUSTOMER.names)
        .groupBy(*DIM_CUSTOMER.names)
        .agg(F.max("row_id").alias("row_id"))
    )
    latest_versions = first_per_key(versions, [key], desc("row_id"))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(key, struct(*attributes).alias("old"))
        .join(
            latest_versions.select(key, struct(*attributes).alias("new")), key, "full"
        )
        .select(key, coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
    )
