"""Skew-resistant aggregation for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import materialize


def with_group_values(
    input_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are salted by a hash of ``salt_by``. The aggregation combines map-side and collects each
    group's salts, so its result is replicated only to those: once for a single-row group, and to
    every partition for a hot key. The keys must not be null, and ``input_df`` is read twice.

    Groups that fail ``having`` get nulls. The remaining groups are materialized first, so that
    Spark knows their size and can broadcast them if they are small, leaving ``input_df`` unshuffled.
    """
    salt = pmod(
        xxhash64(salt_by, lit("salt")),
        lit(fixed_partition_count(input_df.sparkSession)),
    )
    salted_df = input_df.withColumn("_salt", salt.cast("int"))
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    per_salt_df = aggregated_df.withColumn("_salt", explode("_salt"))
    if having is not None:
        per_salt_df = materialize(per_salt_df.filter(having))
    return salted_df.join(per_salt_df, [*keys, "_salt"], "left").select(
        *input_df.columns, *aggregates
    )


def hash_to_block(column: str, num_blocks: Column | str, seed: int = 0) -> Column:
    """Hash a column to a zero-based block index. Deterministic, so task retries are safe."""
    return pmod(xxhash64(column, lit(seed)), num_blocks)
