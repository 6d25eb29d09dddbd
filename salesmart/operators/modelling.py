"""Build a star schema of four dimensions and one fact table from order lines.

"First" always means the lowest ``row_id``, never physical row order, so every load of the same
extract produces the same rows and keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, row_number

from salesmart.functions.dates import calendar_attributes
from salesmart.operators.cleaning import conform_types
from salesmart.operators.joins import join_null_safe, splittable
from salesmart.operators.ordering import first_per_key, add_surrogate_keys
from salesmart.schema import (
    ADDRESS_COLUMNS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_SALES,
    LINE_COLUMNS,
    LOCATION_COLUMNS,
    Star,
    TableSpec,
)
from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import materialize


def distinct_with_first_row_id(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with its lowest ``row_id``."""
    return lines.groupBy(*columns).agg(F.min("row_id").alias("row_id"))


def date_dimension(lines: DataFrame, after: int = 0) -> DataFrame:
    """Build one row per order date, with keys assigned in first-seen order from ``after + 1``.

    An unpartitioned window is safe here because the number of distinct dates is small.
    """
    dates = distinct_with_first_row_id(
        lines.dropna(subset=["order_date"]), ["order_date"]
    )
    date_id = (
        row_number().over(Window.orderBy("row_id", "order_date")).cast("long") + after
    )
    order_date = col("order_date")
    attributes = {
        "date_id": date_id,
        "full_date": order_date,
        **calendar_attributes(order_date),
    }
    return dates.withColumns(attributes).select(*DIM_DATE.names)


def region_dimension(lines: DataFrame, after: int = 0) -> DataFrame:
    """Build one row per address and country, keyed in first-seen order from ``after + 1``."""
    locations = add_surrogate_keys(
        distinct_with_first_row_id(lines, LOCATION_COLUMNS),
        "region_id",
        ["row_id", *LOCATION_COLUMNS],
        after,
    )
    return locations.select(*DIM_REGION.names)


def customer_dimension(lines: DataFrame) -> DataFrame:
    """Return all distinct customer versions, leaving conflicts for the key check to reject."""
    return lines.select(*DIM_CUSTOMER.names).dropna(subset=["customer_id"]).distinct()


def with_version_count(df: DataFrame, key: str) -> DataFrame:
    """Add ``versions``, the number of rows with the same key. More than 1 indicates a conflict."""
    counts = df.groupBy(key).agg(count("*").alias("versions"))
    return df.join(splittable(counts), key)


def deduplicate_by_business_key(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one dimension row per business key, taking all attributes from its first line."""
    versions = distinct_with_first_row_id(lines.dropna(subset=[spec.key]), spec.names)
    return first_per_key(versions, [spec.key], "row_id", *spec.names[1:]).drop("row_id")


def product_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per product ID, keeping the first version of IDs reused under other names."""
    return deduplicate_by_business_key(lines, DIM_PRODUCT)


DIMENSION_BUILDERS = {
    DIM_DATE.name: date_dimension,
    DIM_CUSTOMER.name: customer_dimension,
    DIM_PRODUCT.name: product_dimension,
    DIM_REGION.name: region_dimension,
}


def build_key_lookup(
    dimension: DataFrame, key: str, natural_key: Sequence[str]
) -> DataFrame:
    """Return the lowest surrogate key per natural key, so that lookup joins cannot fan out."""
    min_keys = dimension.groupBy(*natural_key).agg(F.min(key).alias(key))
    return splittable(min_keys.select(key, *natural_key))


def lookup_date_key(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``date_id``. Unmatched lines are kept with a null key."""
    date_keys = dates.select(col("full_date").alias("order_date"), "date_id")
    return lines.join(date_keys, "order_date", "left")


def lookup_region_key(
    lines: DataFrame, regions: DataFrame, on: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Add ``region_id`` using a null-safe join. Unmatched lines are kept with a null key.

    Country is not part of the default join key, so an address that exists in two countries
    duplicates its lines. The load's quality gates reject such addresses for this reason.
    """
    return join_null_safe(lines, regions.select(*on, "region_id"), on, "left")


def lookup_keys(lines: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``date_id`` and ``region_id``, and flag lines missing either key as ``unmatched``."""
    keyed_lines = lookup_region_key(lookup_date_key(lines, dates), regions)
    return keyed_lines.withColumn("unmatched", isnull("date_id") | isnull("region_id"))


def build_fact_rows(keyed_lines: DataFrame, after: int = 0) -> DataFrame:
    """Build facts from lines with dimension keys, numbered in source order from ``after + 1``.

    Amounts are rounded to cents and become null on overflow; the load's quality gates reject such
    lines upstream. Ties on ``row_id`` are broken by the remaining columns.
    """
    fact_cols = FACT_SALES.names[1:]
    projected = keyed_lines.withColumnRenamed("sales", "sales_amount").select(
        "row_id", *fact_cols
    )
    sort_cols = list(dict.fromkeys(["row_id", "region_id", *fact_cols]))
    facts = add_surrogate_keys(
        projected,
        "sales_id",
        sort_cols,
        after,
        fixed_partition_count(keyed_lines.sparkSession),
    )
    return conform_types(facts, FACT_SALES, strict=False)


def sales_fact(lines: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Build one fact row per line, looking up its date and region keys."""
    return build_fact_rows(lookup_keys(lines, dates, regions))


def loaded_facts(lines: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Build facts like ``sales_fact``, relying on the quality gates to rule out join fan-out.

    Surrogate keys are assigned before the lookups, so the sort's sampling pass does not rerun them.
    """
    required_cols = {
        "row_id",
        "order_date",
        "sales",
        *ADDRESS_COLUMNS,
        *FACT_SALES.names,
    }
    sort_cols = [name for name in LINE_COLUMNS if name in required_cols]
    num_partitions = fixed_partition_count(lines.sparkSession)
    numbered = add_surrogate_keys(
        lines.select(*sort_cols), "sales_id", sort_cols, slices=num_partitions
    )
    facts = lookup_keys(numbered, dates, regions).withColumnRenamed(
        "sales", "sales_amount"
    )
    return conform_types(facts, FACT_SALES, strict=False)


def build_star(lines: DataFrame) -> Star:
    """Build a star schema without validating or publishing it. Tables are built on first access."""

    def build_table(table_name: str) -> DataFrame:
        if table_name == FACT_SALES.name:
            return sales_fact(lines, star.dates, star.regions)
        return materialize(DIMENSION_BUILDERS[table_name](lines))

    star = Star(build_table)
    return star
