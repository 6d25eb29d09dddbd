"""Join and union helpers shared by the other operators.

Lookups have no broadcast hint because dimensions grow with the data. Spark broadcasts a table if
its measured size is within the threshold and shuffles otherwise. In a shuffle join, known hot keys
such as the walk-in account are salted, and adaptive query execution (AQE) handles any other skew.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from salesmart.session import fixed_partition_count

# Any key outside the top 1000 holds at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def _will_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_bytes <= threshold


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``left`` to avoid skew.

    Salting is skipped if Spark can broadcast ``right``. Otherwise the keys are counted first. Keys
    with more rows than an average partition are spread across partitions, and their rows in
    ``right`` are replicated for each salt. If ``left`` is expensive to compute twice, pass a
    materialized ``source`` with the same keys to count instead.
    """
    if _will_broadcast(right):
        return left.join(right, key, how)
    num_partitions = fixed_partition_count(left.sparkSession)
    counts = (source or left).groupBy(key).count()
    skewed = counts.filter(
        col("count") * num_partitions > counts.agg(F.sum("count")).scalar()
    )
    hot_keys = [value for value, _ in skewed.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
    num_salts = when(isnull(key) | col(key).isin(hot_keys), num_partitions).otherwise(1)
    salted = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def splittable(agg_df: DataFrame) -> DataFrame:
    """Repartition an aggregate so AQE can split a skewed join on its key (the first column).

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would not be reshuffled, which leaves the hot key in one
    task. Repartitioning the small side by a different hash re-enables the split. Unlike
    round-robin partitioning, hash partitioning is deterministic across task retries.
    """
    return agg_df.repartition(xxhash64(agg_df.columns[0]))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
