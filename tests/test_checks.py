"""Tests that quality checks pass on the sample dataset and count injected defects exactly."""

import pytest
from pyspark.sql.functions import col

from salesmart.operators import checks, quality
from salesmart.operators.modelling import lookup_keys
from salesmart.plans.quarantine import ACCEPTED_LINES
from salesmart.sources.releases import open_release
from tests.shop import inject_defect
from tests.support import texts


def failures(report_df):
    return get_failed_checks(report_df.collect())


def get_failed_checks(check_results):
    failed_checks = [check for check in check_results if not check.passed]
    return {
        (check.check_name, check.subject): check.violations for check in failed_checks
    }


@pytest.mark.parametrize(
    ("orders", "lines", "passed"),
    [(2, 3, True), (2, 5, True), (1, 8, False), (1, 0, False)],
)
def test_lines_per_order_bounds_are_inclusive(spark, orders, lines, passed):
    facts_df = spark.range(lines).select((col("id") % orders).alias("order_id"))
    assert checks.check_lines_per_order(facts_df).first().passed is passed
