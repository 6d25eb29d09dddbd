"""Classify fact rows as kept or rejected, with a reason for each rejection.

Invalid keys are detected first with single-column scans. The results are usually small enough for
Spark to broadcast, so full fact rows are shuffled only when they share a ``sales_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from salesmart.operators import checks
from salesmart.operators.joins import salted_join
from salesmart.schema import FACT_SALES, FOREIGN_KEYS, Star
from salesmart.session import run_concurrently
from salesmart.sources.scratch import materialize

KEPT = "kept"
DUPLICATE_KEY = "duplicate_key"


def _has_key_violation(key: str) -> Column:
    return isnotnull(f"suspect_{key}")


def _flag_key_violations(facts: DataFrame, star: Star) -> DataFrame:
    """Flag orphan foreign keys and duplicate ``sales_id`` values."""
    violations_by_key = {
        **{
            key: checks.find_orphan_keys(facts, star.table(name), key)
            for key, name in FOREIGN_KEYS.items()
        },
        FACT_SALES.key: checks.find_duplicate_keys(facts, FACT_SALES.key),
    }
    write_tasks = [
        partial(materialize, violations.select(key, lit(True).alias(f"suspect_{key}")))
        for key, violations in violations_by_key.items()
    ]
    for key, violations in zip(
        violations_by_key, run_concurrently(facts.sparkSession, write_tasks)
    ):
        facts = salted_join(facts, violations, key, "left")
    return facts


def _first_failed_check() -> Column:
    rules = [
        *checks.not_null_rules(FACT_SALES.columns),
        *checks.limit_rules(FACT_SALES.columns),
        *(
            checks.Rule("foreign_key", key, _has_key_violation(key))
            for key in FOREIGN_KEYS
        ),
        *checks.measure_rules("range", "sales_amount"),
    ]
    return coalesce(*(when(rule.broken, rule.check_name) for rule in rules))


def _resolve_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to otherwise valid facts, any number of which may share a key.

    A key's highest-priority facts are identical if their min equals their max. Both aggregates are
    partially computed before the shuffle, so no task has to gather all rows for a key.
    """
    numbered = materialize(duplicates.withColumn("row", monotonically_increasing_id()))
    fact_struct = struct(*FACT_SALES.names).alias("fact")
    bounds = numbered.groupBy(FACT_SALES.key).agg(
        F.min(struct(~col("stored"), fact_struct, "row")).alias("least"),
        F.max(struct("stored", fact_struct)).alias("greatest"),
    )
    consistent_keys = bounds.filter(col("least.fact").eqNullSafe(col("greatest.fact")))
    rows_to_keep = materialize(
        consistent_keys.select(FACT_SALES.key, col("least.row").alias("winner"))
    )
    outcome = when(col("row") == col("winner"), KEPT).otherwise(DUPLICATE_KEY)
    return salted_join(numbered, rows_to_keep, FACT_SALES.key, "left").withColumn(
        "outcome", outcome
    )


def classify_facts(star: Star, staged_facts: DataFrame | None = None) -> DataFrame:
    """Return all stored facts and ``staged_facts`` unchanged, with an added ``outcome`` column.

    The outcome is the first failed check among ``not_null``, ``max_length``, ``foreign_key`` and
    ``range``. Among valid facts sharing a ``sales_id``, stored rows take priority over staged rows.
    One highest-priority row is ``kept`` if those rows are identical, and none if they conflict. The
    rest are marked ``duplicate_key``. The result does not depend on row order.
    """
    facts = star.facts.withColumn("stored", lit(True))
    if staged_facts is not None:
        facts = facts.unionByName(staged_facts.withColumn("stored", lit(False)))
    classified = _flag_key_violations(facts, star).withColumn(
        "outcome", coalesce(_first_failed_check(), lit(KEPT))
    )
    needs_dedup = (col("outcome") == KEPT) & _has_key_violation(FACT_SALES.key)
    columns = [*FACT_SALES.names, "outcome"]
    return classified.filter(~needs_dedup)[columns].union(
        _resolve_duplicate_keys(classified.filter(needs_dedup))[columns]
    )
