"""Compare the ordering operators with plain Python, using groups that span many partitions."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from salesmart.operators.ordering import (
    OrderedGroups,
    exact_quantiles,
    add_surrogate_keys,
)
from tests.support import assert_same_rows, table

SCHEMA = "owner string, place long, amount long"


@pytest.fixture(scope="module")
def groups():
    """Return sorted rows by owner, including a null key and a hot key with nearly half the rows."""
    rng, by_owner = random.Random(3), {}
    for place in sorted(rng.sample(range(-(10**15), 10**15), 900)):
        owner = rng.choice(
            ["hot", "hot", None, f"a{rng.randrange(40)}", f"z{rng.randrange(5)}"]
        )
        by_owner.setdefault(owner, []).append((owner, place, rng.randrange(-20, 60)))
    return by_owner


@pytest.fixture(scope="module")
def rows(spread_spark, groups):
    all_rows = [row for group in groups.values() for row in group]
    return table(spread_spark, SCHEMA, all_rows).repartition(5, "amount")


def test_surrogate_keys_are_consecutive_in_sort_order(rows):
    keyed_rows = add_surrogate_keys(rows, "key", [desc("place")], after=100).collect()
    sorted_rows = sorted(keyed_rows, key=lambda row: -row.place)
    assert [row.key for row in sorted_rows] == list(range(101, 1001))


def test_key_assignment_spreads_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(lit(7).alias("place"))
    keyed_df = add_surrogate_keys(duplicates_df, "key", ["place"], slices=8)
    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 8001))
    file_names_df = spark.read.parquet(*keyed_df.inputFiles()).select(
        "_metadata.file_name"
    )
    assert max(Counter(file_names_df.collect()).values()) <= 2000


def test_running_sums_lag_and_lead_cross_partition_boundaries(rows, groups):
    ordered = OrderedGroups.of(rows, ["owner"], ["place"])
    result_df = ordered.running_sums(so_far=col("amount")).neighbours("amount").rows
    expected = []
    for group in groups.values():
        amounts = [amount for _, _, amount in group]
        columns = zip(
            group, accumulate(amounts), [None, *amounts], [*amounts[1:], None]
        )
        expected += [
            (*row, cumsum, sum(amounts), *lag_lead)
            for row, cumsum, *lag_lead in columns
        ]
    assert_same_rows(result_df.collect(), expected)


def test_exact_quantiles_use_nearest_rank(rows, groups):
    quantiles = {
        "low": Fraction(1, 5),
        "median": Fraction(1, 2),
        "highest": Fraction(1),
    }
    expected = []
    for owner, group in groups.items():
        amounts = sorted(amount for _, _, amount in group)
        quantile_values = [
            amounts[math.ceil(q * len(amounts)) - 1] for q in quantiles.values()
        ]
        expected.append((owner, len(amounts), *quantile_values))
    assert_same_rows(
        exact_quantiles(rows, ["owner"], "amount", **quantiles).collect(), expected
    )
