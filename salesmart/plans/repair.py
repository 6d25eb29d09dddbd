"""Repair a warehouse that fails its audit without losing any fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.operators.checks import check_same_rows, enforce_report
from salesmart.operators.quality import check_table_constraints
from salesmart.operators.repair import KEPT, classify_facts
from salesmart.schema import FACT_SALES
from salesmart.sources.releases import Release, open_release
from salesmart.sources.scratch import temporary_tables

QUARANTINED_FACTS = "quarantined_facts"


@temporary_tables()
def repair_warehouse(
    spark: SparkSession, root: str, staged: DataFrame | None = None
) -> Release:
    """Load valid ``staged`` facts and move all invalid facts to ``quarantined_facts``.

    Values are not corrected and dimension files are not rewritten. Invalid rows are appended to
    the quarantine with their ``outcome``, preserving rows from earlier repairs. Both tables are
    published atomically. Raises ``QualityError`` without publishing if the written facts violate
    a constraint or the valid and newly quarantined rows do not reconcile with the input.
    """
    release = open_release(spark, root)
    input_facts = (
        release.star.facts if staged is None else release.star.facts.unionByName(staged)
    )
    classified = classify_facts(release.star, staged)
    is_valid = col("outcome") == KEPT

    draft = release.draft()
    draft.replace({FACT_SALES.name: classified.filter(is_valid).drop("outcome")})
    draft.append({QUARANTINED_FACTS: classified.filter(~is_valid).hint("rebalance")})

    newly_quarantined = draft.added_since(release, QUARANTINED_FACTS).drop("outcome")
    reconciliation = check_same_rows(
        input_facts, draft.star.facts.unionByName(newly_quarantined), FACT_SALES.name
    )
    enforce_report(
        check_table_constraints(draft.star, FACT_SALES).unionByName(reconciliation),
        "repair",
    )
    return draft.publish()


def fact_outcomes(release: Release) -> DataFrame:
    """Return a repaired warehouse's valid and quarantined facts, each with its ``outcome``."""
    valid_facts = release.star.facts.withColumn("outcome", lit(KEPT))
    return valid_facts.unionByName(release.read(QUARANTINED_FACTS))
