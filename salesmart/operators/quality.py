"""Data quality check suites for source extracts and the warehouse star schema."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    greatest,
    lit,
    min_by,
    translate,
    trim,
    when,
)

from salesmart.functions.dates import month_start
from salesmart.functions.money import AMOUNT, MONEY, round_to_cents, total
from salesmart.functions.text import concat_matching_names
from salesmart.operators import checks
from salesmart.operators.checks import Rule
from salesmart.operators.joins import join_null_safe, union_all
from salesmart.operators.modelling import customer_dimension
from salesmart.schema import (
    ACCEPTED_VALUES,
    ADDRESS_COLUMNS,
    DIM_CUSTOMER,
    DIM_REGION,
    FOREIGN_KEYS,
    LINE_CONSTRAINTS,
    POSTAL_WIDTH,
    STAR_TABLES,
    Star,
    TableSpec,
)

# Columns that must be populated in every order line or fact row.
REQUIRED_LINE_COLUMNS = (
    "order_id order_date customer_id product_id region sales quantity".split()
)
REQUIRED_FACT_COLUMNS = ["order_id", *FOREIGN_KEYS, "sales_amount", "quantity"]
# Business keys of the dimensions where conflicting source lines produce duplicate keys.
BUSINESS_KEYS = {
    DIM_CUSTOMER.name: (DIM_CUSTOMER.key,),
    DIM_REGION.name: ADDRESS_COLUMNS,
}


def source_rule_checks(lines: DataFrame) -> DataFrame:
    """Evaluate the cleaning rules. Only postal code width is blocking; others are informational."""
    rules = [
        checks.length_rule("postal_code", POSTAL_WIDTH, "postal_width"),
        checks.date_order_rule("order_date", "ship_date", "ship_before_order"),
        checks.range_rule("sales", col("sales") >= 0, "negative_sales"),
        checks.range_rule("quantity", col("quantity") > 0, "quantity_not_positive"),
        checks.range_rule(
            "discount", col("discount").between(0, 1), "discount_out_of_range"
        ),
    ]
    return checks.evaluate_rules(lines, rules)


def _line_constraint_rules() -> list[Rule]:
    return checks.not_null_rules(LINE_CONSTRAINTS) + checks.limit_rules(
        LINE_CONSTRAINTS
    )


def _gate_rules(lines: DataFrame) -> list[Rule]:
    required_rules = checks.required_rules(lines, REQUIRED_LINE_COLUMNS)
    return required_rules + checks.measure_rules("measure", "sales")


def check_preload_gates(lines: DataFrame) -> DataFrame:
    """Check required values, unrounded measures, and that each customer has one version."""
    conflicts = checks.check_business_key(customer_dimension(lines), "customer_id")
    return checks.evaluate_rules(lines, _gate_rules(lines)).unionByName(conflicts)


def check_line_gates(lines: DataFrame) -> DataFrame:
    """Check each line against the load's quality gates and the declared constraints."""
    return checks.evaluate_rules(lines, _gate_rules(lines) + _line_constraint_rules())


def check_dimension_gate(dimension: DataFrame, table_name: str) -> DataFrame:
    """Check business key uniqueness: one version per customer, or one country per address."""
    return checks.check_business_key(dimension, *BUSINESS_KEYS[table_name])


def check_extract_constraints(lines: DataFrame) -> DataFrame:
    """Report an extract's warehouse constraint violations and where each first occurs."""
    return checks.evaluate_rules(lines, _line_constraint_rules(), locate_by="row_id")


def storable() -> Column:
    """Return a predicate for lines that satisfy the declared warehouse constraints."""
    return ~checks.violates_any_rule(_line_constraint_rules())


def quarantine_reasons() -> Column:
    """Return all row-level reasons a line cannot be loaded, or null if it is valid."""
    measure_violations = {
        rule.subject: rule.broken for rule in checks.measure_rules("measure", "sales")
    }
    return concat_matching_names(
        {
            "missing": checks.violates_any_rule(
                checks.not_null_rules(LINE_CONSTRAINTS)
            ),
            **measure_violations,
            "limit": checks.violates_any_rule(checks.limit_rules(LINE_CONSTRAINTS)),
        }
    )


def find_conflicting_customers(lines: DataFrame) -> DataFrame:
    """Return the IDs of customers that appear with multiple names or segments."""
    version_counts = customer_dimension(lines).groupBy("customer_id").count()
    return version_counts.filter(col("count") > 1).select("customer_id")


def unexpected_labels(
    lines: DataFrame, accepted_values: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Count unexpected labels, suggesting accepted values that differ only in case or padding."""
    column = col("column_name")
    label = col("label")
    candidates = coalesce(
        *(
            when(column == name, lit(list(labels)))
            for name, labels in accepted_values.items()
        )
    )

    def normalize(text: Column) -> Column:
        return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)

    unexpected_exprs = {
        name: when(~col(name).isin(*labels), col(name))
        for name, labels in accepted_values.items()
    }
    return (
        lines.withColumns(unexpected_exprs)
        .unpivot([], list(accepted_values), "column_name", "label")
        .dropna(subset=["label"])
        .groupBy(column, label)
        .agg(count("*").alias("lines"))
        .withColumn(
            "suggestion",
            get(F.filter(candidates, lambda x: normalize(x) == normalize(label)), 0),
        )
    )


def grain_violations(lines: DataFrame) -> DataFrame:
    """Find duplicate order/product pairs and the revenue added by their extra lines."""
    sales = coalesce("sales", lit(0))
    return (
        lines.dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("row_id").alias("distinct_lines"),
            F.min("row_id").alias("first_row_id"),
            (F.sum(sales) - min_by(sales, "row_id"))
            .cast(AMOUNT)
            .alias("surplus_revenue"),
        )
        .filter(col("lines") > 1)
    )


def _fact_rules() -> list[Rule]:
    completeness_rule = checks.completeness_rule("fact_sales", REQUIRED_FACT_COLUMNS)
    return [*checks.measure_rules("range", "sales_amount"), completeness_rule]


def _key_checks(star: Star) -> list[DataFrame]:
    """Build the primary and foreign key checks. Each reads at most one fact table column."""
    return [
        *(
            checks.check_unique(star.table(spec.name), spec.key, spec.name)
            for spec in STAR_TABLES
        ),
        *(
            checks.check_foreign_key(star.facts, star.table(parent), key)
            for key, parent in FOREIGN_KEYS.items()
        ),
    ]


def audit_warehouse(star: Star, source: DataFrame | None = None) -> DataFrame:
    """Run the full suite on a stored warehouse, comparing row counts with ``source`` if given."""
    row_checks = checks.check_stored_facts(star.facts, _fact_rules(), source)
    return union_all([*_key_checks(star), row_checks])


def audit_load(star: Star, source: DataFrame) -> DataFrame:
    """Run the checks that newly written tables must pass before they are published.

    A failed date or location lookup leaves a null key, so the row is reported as an orphan.
    """
    row_checks = checks.check_against_source(source, star.facts, _fact_rules())
    return union_all([*_key_checks(star), row_checks])


def check_table_constraints(star: Star, spec: TableSpec) -> DataFrame:
    """Verify the declared constraints of one table, per column."""
    table = star.table(spec.name)
    rules = checks.not_null_rules(spec.columns) + checks.limit_rules(spec.columns)
    reports = [checks.evaluate_rules(table, rules)]
    for column in spec.columns:
        if column.unique:
            reports.append(checks.check_unique(table, column.name))
        if column.parent:
            reports.append(
                checks.check_foreign_key(table, star.table(column.parent), column.name)
            )
    return union_all(reports)


def check_constraints(star: Star) -> DataFrame:
    """Verify all declared constraints per table and column, since Parquet does not enforce them."""
    return union_all(
        check_table_constraints(star, spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in STAR_TABLES
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Find orphan foreign key values and the revenue that inner joins would silently drop."""
    revenue = total("sales_amount", MONEY).alias("revenue")
    return union_all(
        checks.find_orphan_keys(star.facts, star.table(parent), key, revenue).select(
            lit(key).alias("key_column"),
            col(key).cast("string").alias("key_value"),
            "facts",
            "revenue",
        )
        for key, parent in FOREIGN_KEYS.items()
    )


def reconcile_load(lines: DataFrame) -> DataFrame:
    """Reconcile an extract's monthly row counts and revenue with the facts a load would build.

    Quality gates are not applied. An address with multiple countries fans out its lines as it
    would in the location lookup, so failing months show where a load would be incorrect. The
    fan-out factor is applied to each address's monthly totals to avoid building the fact rows.
    """
    country_counts = lines.groupBy(*ADDRESS_COLUMNS).agg(
        count_distinct("country").alias("countries")
    )
    monthly_totals = lines.groupBy(
        *ADDRESS_COLUMNS, month_start("order_date").alias("month_start")
    ).agg(
        count("*").alias("lines"),
        F.sum("sales").alias("unrounded"),
        F.sum(round_to_cents("sales")).alias("rounded"),
    )
    facts_per_line = greatest("countries", lit(1))
    row_counts_match = col("source_rows") == col("fact_rows")
    within_tolerance = (
        F.abs("gap") <= col("source_rows") * checks.ROUNDING_TOLERANCE_PER_ROW
    )
    return (
        join_null_safe(monthly_totals, country_counts, ADDRESS_COLUMNS, "inner")
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("source_rows"),
            F.sum(col("lines") * facts_per_line).alias("fact_rows"),
            round_to_cents(total("unrounded")).cast(MONEY).alias("source_revenue"),
            total(col("rounded") * facts_per_line, MONEY).alias("stored_revenue"),
        )
        .withColumn("gap", col("stored_revenue") - col("source_revenue"))
        .withColumn("passed", row_counts_match & within_tolerance)
    )
