"""Data quality checks that report all failures instead of failing fast.

A *report* has one row per check: ``check_name``, ``subject``, ``violations``, ``passed``,
``blocking`` (whether a failure aborts the load) and ``observed`` (the metrics being compared).
Row-level checks are ``Rule`` instances, and ``evaluate_rules`` runs any number of them in one scan.
``enforce_report`` applies a report as a quality gate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from salesmart.functions.money import MONEY, round_to_cents, ratio, total
from salesmart.functions.text import any_of
from salesmart.operators.profiling import missing_to_null
from salesmart.operators.summaries import as_struct, row_hash, sum_or_zero, summarize
from salesmart.schema import ColumnSpec

log = logging.getLogger(__name__)

# Maximum error introduced by rounding one amount to cents.
ROUNDING_TOLERANCE_PER_ROW = Decimal("0.005")
# Inclusive bounds on the expected average number of lines per order.
EXPECTED_ORDER_SIZE_RANGE = Decimal("1.5"), Decimal("2.5")


class QualityError(Exception):
    """Raised when blocking checks fail. ``failures`` holds their report rows."""

    def __init__(self, stage: str, failures: Sequence[Row]):
        self.failures = list(failures)
        super().__init__(f"{stage} failed: " + "; ".join(map(describe, failures)))


def describe(result: Row) -> str:
    """Format a report row as a one-line message."""
    observed = f" ({result.observed})" if result.observed else ""
    return f"{result.check_name} on {result.subject}: {result.violations} violations{observed}"


def enforce_report(report: DataFrame, stage: str) -> list[Row]:
    """Collect, log and return a report's rows; raise ``QualityError`` if a blocking check fails."""
    return enforce_results(report.collect(), stage)


def enforce_results(results: list[Row], stage: str) -> list[Row]:
    """Log and return collected results; raise ``QualityError`` if a blocking check failed."""
    for result in results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "%s: %s",
            stage,
            describe(result),
        )
    if failures := [
        result for result in results if result.blocking and not result.passed
    ]:
        raise QualityError(stage, failures)
    return results


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. A row fails if ``broken`` is true; a null result passes."""

    check_name: str
    subject: str
    broken: Column
    blocking: bool = True


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return coalesce(any_of(rule.broken for rule in rules), lit(False))


def _build_result(
    check_name: str,
    subject: str,
    violations: Column,
    blocking: bool = True,
    observed: Column | None = None,
) -> dict:
    return {
        "check_name": check_name,
        "subject": subject,
        "violations": violations,
        "passed": violations == 0,
        "blocking": blocking,
        "observed": lit(observed).cast("string"),
    }


def _build_rule_result(rule: Rule) -> dict:
    return _build_result(
        rule.check_name, rule.subject, count_if(rule.broken), rule.blocking
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], locate_by: str | None = None
) -> DataFrame:
    """Count the rows that violate each rule in a single scan.

    If ``locate_by`` is set, add ``first_<locate_by>``, its minimum among the violating rows.
    """
    results = []
    for rule in rules:
        result = _build_rule_result(rule)
        if locate_by:
            result[f"first_{locate_by}"] = F.min(when(rule.broken, col(locate_by)))
        results.append(result)
    return summarize(df, results)


def required_rules(df: DataFrame, columns: Sequence[str]) -> list[Rule]:
    """Build one rule per column that rejects missing values (null, empty string or NaN)."""
    return [
        Rule("required", name, missing_to_null(df, name).isNull()) for name in columns
    ]


def completeness_rule(
    subject: str, columns: Sequence[str], check_name: str = "complete"
) -> Rule:
    """Build a rule that rejects nulls in ``columns``. A row with several nulls counts once."""
    return Rule(check_name, subject, any_of(isnull(name) for name in columns))


def length_rule(column: str, width: int, check_name: str = "length") -> Rule:
    """Build a rule that requires exactly ``width`` characters. Nulls are violations."""
    return Rule(check_name, column, ~length(column).eqNullSafe(width))


def date_order_rule(
    start_col: str, end_col: str, check_name: str = "date_order"
) -> Rule:
    """Build a non-blocking rule that flags rows where ``end_col`` precedes ``start_col``."""
    return Rule(check_name, end_col, col(end_col) < col(start_col), blocking=False)


def range_rule(column: str, in_range: Column, check_name: str = "range") -> Rule:
    """Build a non-blocking rule that flags rows where ``in_range`` is false."""
    return Rule(check_name, column, ~in_range, blocking=False)


def measure_rules(check_name: str, amount_col: str) -> list[Rule]:
    """Build rules for quantity > 0 and amount >= 0. Free items and losses are valid."""
    return [
        Rule(check_name, "quantity", col("quantity") <= 0),
        Rule(check_name, amount_col, col(amount_col) < 0),
    ]


def not_null_rules(columns: Sequence[ColumnSpec]) -> list[Rule]:
    """Build rules for the schema's not-null constraints."""
    required_cols = [column.name for column in columns if not column.nullable]
    return [Rule("not_null", name, isnull(name)) for name in required_cols]


def limit_rules(columns: Sequence[ColumnSpec]) -> list[Rule]:
    """Build rules for the schema's string lengths and decimal precisions (after rounding)."""
    rules = []
    for column in columns:
        value = col(column.name)
        if column.max_length:
            rules.append(
                Rule("max_length", column.name, length(value) > column.max_length)
            )
        elif isinstance(column.type, DecimalType):
            overflows = value.isNotNull() & value.try_cast(column.type).isNull()
            rules.append(Rule("precision", column.name, overflows))
    return rules


def check_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the number of missing values per column."""
    return evaluate_rules(df, required_rules(df, columns))


def check_complete_rows(
    df: DataFrame, columns: Sequence[str], subject: str
) -> DataFrame:
    """Report the number of rows with a null in any of ``columns``."""
    return evaluate_rules(df, [completeness_rule(subject, columns)])


def check_lookups(
    df: DataFrame, keys: Sequence[str] = ("date_id", "region_id")
) -> DataFrame:
    """Report the number of lines with a null key after the dimension lookups."""
    return evaluate_rules(df, [completeness_rule(",".join(keys), keys, "lookup")])


def check_length(df: DataFrame, column: str, width: int) -> DataFrame:
    """Report the number of values that are null or not exactly ``width`` characters long."""
    return evaluate_rules(df, [length_rule(column, width)])


def check_date_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Report the number of rows where ``end_col`` precedes ``start_col`` (non-blocking)."""
    return evaluate_rules(df, [date_order_rule(start_col, end_col)])


def check_ranges(df: DataFrame, ranges: Mapping[str, Column]) -> DataFrame:
    """Report the number of rows that fail each column's condition in ``ranges`` (non-blocking)."""
    return evaluate_rules(
        df, [range_rule(name, in_range) for name, in_range in ranges.items()]
    )


def check_measures(facts: DataFrame, amount_col: str = "sales_amount") -> DataFrame:
    """Report the numbers of non-positive quantities and negative amounts."""
    return evaluate_rules(facts, measure_rules("range", amount_col))


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each duplicated key value with its ``count``."""
    return df.groupBy(*key_cols).count().filter(col("count") > 1)


def check_unique(df: DataFrame, key: str, subject: str | None = None) -> DataFrame:
    """Report the number of duplicated key values. Three rows sharing a key are one violation."""
    return summarize(
        find_duplicate_keys(df, key),
        [_build_result("unique", subject or key, count("*"))],
    )


def check_business_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Report the number of rows with a duplicated key. Three versions are three violations."""
    result = _build_result("business_key", ",".join(key_cols), sum_or_zero("count"))
    return summarize(find_duplicate_keys(df, *key_cols), [result])


def find_orphan_keys(
    facts: DataFrame, parent: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Return each ``key`` value unmatched in ``parent``, including null, with its ``facts`` count.

    Facts are pre-aggregated by key so that hot keys do not skew the join.
    """
    key_counts = facts.groupBy(key).agg(count("*").alias("facts"), *measures)
    return key_counts.join(parent.select(key), key, "left_anti")


def check_foreign_key(
    facts: DataFrame, parent: DataFrame, key: str, subject: str | None = None
) -> DataFrame:
    """Report the number of fact rows whose foreign key has no match in ``parent``."""
    result = _build_result("foreign_key", subject or key, sum_or_zero("facts"))
    return summarize(find_orphan_keys(facts, parent, key), [result])


def _lines_per_order_result(min_avg: Decimal, max_avg: Decimal) -> dict:
    line_count = count("*")
    order_count = count_distinct("order_id")
    in_range = (order_count > 0) & line_count.between(
        order_count * min_avg, order_count * max_avg
    )
    observed = concat(
        ratio(line_count, order_count).cast("string"), lit(" lines per order")
    )
    return _build_result(
        "lines_per_order", "fact_sales", (~in_range).cast("long"), False, observed
    )


def check_lines_per_order(
    facts: DataFrame,
    min_avg: Decimal = EXPECTED_ORDER_SIZE_RANGE[0],
    max_avg: Decimal = EXPECTED_ORDER_SIZE_RANGE[1],
) -> DataFrame:
    """Check that orders exist and their average line count is within range (non-blocking)."""
    return summarize(facts, [_lines_per_order_result(min_avg, max_avg)])


def _build_comparison_result(
    check_name: str, violations: Column, expected: Column, actual: Column
) -> dict:
    observed = format_string(
        "source %s, stored %s", expected.cast("string"), actual.cast("string")
    )
    return _build_result(
        check_name, "fact_sales", violations.cast("long"), observed=observed
    )


def _row_count_result() -> dict:
    expected = F.sum("source_rows")
    actual = F.sum("fact_rows")
    return _build_comparison_result(
        "row_count", F.abs(actual - expected), expected, actual
    )


def _revenue_result(tolerance: Decimal | None = None) -> dict:
    expected = round_to_cents(total("source_revenue"))
    actual = total("revenue", MONEY)
    max_diff = (
        F.sum("source_rows") * ROUNDING_TOLERANCE_PER_ROW
        if tolerance is None
        else lit(tolerance)
    )
    return _build_comparison_result(
        "revenue", F.abs(actual - expected) > max_diff, expected, actual
    )


def _compare_totals(
    source: DataFrame,
    facts: DataFrame,
    comparisons: Sequence[dict],
    fact_results: Sequence[dict] = (),
) -> DataFrame:
    """Compare source and fact totals, computing ``fact_results`` in the same fact table scan."""
    source_totals = source.agg(
        count("*").alias("source_rows"), F.sum("sales").alias("source_revenue")
    )
    results_by_alias = {f"own_{i}": result for i, result in enumerate(fact_results)}
    fact_totals = facts.agg(
        count("*").alias("fact_rows"),
        F.sum("sales_amount").alias("revenue"),
        *(as_struct(result).alias(name) for name, result in results_by_alias.items()),
    )
    unpacked_results = [
        {field: F.max(name)[field] for field in results_by_alias[name]}
        for name in results_by_alias
    ]
    combined = source_totals.unionByName(fact_totals, allowMissingColumns=True)
    return summarize(combined, [*unpacked_results, *comparisons])


def check_row_count(source: DataFrame, facts: DataFrame) -> DataFrame:
    """Report the absolute difference between the source and fact row counts."""
    return _compare_totals(source, facts, [_row_count_result()])


def check_same_rows(expected: DataFrame, actual: DataFrame, subject: str) -> DataFrame:
    """Check by row count and checksum that two tables hold the same rows, including duplicates."""
    sign = col("_sign")
    combined = expected.withColumn("_sign", lit(1)).unionByName(
        actual.withColumn("_sign", lit(-1))
    )
    has_mismatch = (sum_or_zero(sign) != 0) | (
        sum_or_zero(sign * row_hash(expected.columns)) != 0
    )
    return summarize(
        combined, [_build_result("same_rows", subject, has_mismatch.cast("long"))]
    )


def reconcile_totals(
    source: DataFrame, facts: DataFrame, tolerance: Decimal | None = None
) -> DataFrame:
    """Reconcile fact revenue with the source. The default tolerance allows for per-row rounding."""
    return _compare_totals(source, facts, [_revenue_result(tolerance)])


def check_against_source(
    source: DataFrame, facts: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Reconcile row counts and revenue and apply ``rules`` to the facts, in one scan per table."""
    return _compare_totals(
        source,
        facts,
        [_row_count_result(), _revenue_result()],
        [*map(_build_rule_result, rules)],
    )


def check_stored_facts(
    facts: DataFrame, rules: Sequence[Rule], source: DataFrame | None = None
) -> DataFrame:
    """Check ``rules``, lines per order and, if ``source`` is given, the row count in one scan."""
    fact_results = [
        *map(_build_rule_result, rules),
        _lines_per_order_result(*EXPECTED_ORDER_SIZE_RANGE),
    ]
    return (
        summarize(facts, fact_results)
        if source is None
        else _compare_totals(source, facts, [_row_count_result()], fact_results)
    )
