"""Incrementally load a new extract into a published warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmart.operators import checks, modelling
from salesmart.operators.changes import merge_customers
from salesmart.operators.inventory import table_figures
from salesmart.operators.joins import join_null_safe
from salesmart.operators.quality import storable
from salesmart.plans.loading import create_warehouse
from salesmart.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_SALES,
    LOCATION_COLUMNS,
    Star,
)
from salesmart.sources.releases import Release
from salesmart.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)


@temporary_tables()
def add_extract(lines: DataFrame, root: str) -> Release:
    """Idempotently append orders that are not yet in the warehouse.

    Lines that violate a declared constraint are skipped. Existing rows and keys never change, new
    surrogate keys continue from the current maximum, and all five tables are published atomically.
    """
    release = create_warehouse(lines.sparkSession, root)
    pending = materialize(_pending_lines(lines, release.star))
    counts = dict(pending.groupBy("storable").count().collect())
    if invalid_count := counts.get(False):
        log.warning(
            "%d lines break a declared constraint and are left out", invalid_count
        )
    if not counts.get(True):
        log.info("no new orders")
        return release

    new_lines = pending.filter("storable").drop("storable")
    table_stats = table_figures(release.star).select("table_name", "max_key").collect()
    max_keys = {table_name: key or 0 for table_name, key in table_stats}
    draft = release.draft()
    draft.append(_build_new_dimension_rows(new_lines, release.star, max_keys))
    draft.append({FACT_SALES.name: _build_new_facts(new_lines, draft.star, max_keys)})
    added_facts = draft.added_since(release, FACT_SALES.name)
    audit = checks.check_row_count(new_lines, added_facts).unionByName(
        checks.check_lookups(added_facts)
    )
    checks.enforce_report(audit, "audit")
    return draft.publish()


def _pending_lines(lines: DataFrame, star: Star) -> DataFrame:
    """Return lines from new orders plus all invalid lines, checking ``storable`` once per line."""
    loaded_orders = materialize(
        _find_loaded_orders(lines.select("order_id").distinct(), star)
    )
    is_loaded_and_valid = (col("order_id") == col("loaded_id")) & col("storable")
    return lines.withColumn("storable", storable()).join(
        loaded_orders.toDF("loaded_id"), is_loaded_and_valid, "anti"
    )


def _find_loaded_orders(incoming_orders: DataFrame, star: Star) -> DataFrame:
    """Return the incoming order IDs that are already loaded.

    For a small extract, Spark filters the facts first, so non-matching rows are not shuffled.
    """
    return (
        star.facts.select("order_id")
        .distinct()
        .join(incoming_orders, "order_id", "left_semi")
    )


def _build_new_dimension_rows(
    lines: DataFrame, star: Star, max_keys: dict[str, int]
) -> dict[str, DataFrame]:
    def find_new_rows(
        columns: Sequence[str], existing: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        incoming = modelling.distinct_with_first_row_id(lines, columns)
        return join_null_safe(
            incoming, existing.select(*join_keys), join_keys, "left_anti"
        )

    existing_dates = star.dates.withColumnRenamed("full_date", "order_date")
    new_dates = find_new_rows(["order_date"], existing_dates, ["order_date"])
    new_customers = find_new_rows(
        DIM_CUSTOMER.names, star.customers, [DIM_CUSTOMER.key]
    )
    new_products = find_new_rows(DIM_PRODUCT.names, star.products, [DIM_PRODUCT.key])
    new_locations = find_new_rows(LOCATION_COLUMNS, star.regions, LOCATION_COLUMNS)
    return {
        DIM_DATE.name: modelling.date_dimension(
            new_dates, after=max_keys[DIM_DATE.name]
        ),
        DIM_CUSTOMER.name: modelling.deduplicate_by_business_key(
            new_customers, DIM_CUSTOMER
        ),
        DIM_PRODUCT.name: modelling.deduplicate_by_business_key(
            new_products, DIM_PRODUCT
        ),
        DIM_REGION.name: modelling.region_dimension(
            new_locations, after=max_keys[DIM_REGION.name]
        ),
    }


def _build_new_facts(
    lines: DataFrame, star: Star, max_keys: dict[str, int]
) -> DataFrame:
    date_lookup = modelling.build_key_lookup(star.dates, "date_id", ["full_date"])
    region_lookup = modelling.build_key_lookup(
        star.regions, "region_id", LOCATION_COLUMNS
    )
    keyed_lines = modelling.lookup_region_key(
        modelling.lookup_date_key(lines, date_lookup),
        region_lookup,
        on=LOCATION_COLUMNS,
    )
    return modelling.build_fact_rows(keyed_lines, after=max_keys[FACT_SALES.name])


def upsert_customers(lines: DataFrame, root: str) -> DataFrame:
    """Upsert the extract's customers into the customer dimension (SCD Type 1, no deletes).

    Returns the published dimension with the ``action`` applied to each row.
    """
    draft = create_warehouse(lines.sparkSession, root).draft()
    merged = materialize(merge_customers(draft.star.customers, lines))
    draft.replace({DIM_CUSTOMER.name: merged.drop("action")})
    actions = merged.select(DIM_CUSTOMER.key, "action")
    return draft.publish().star.customers.join(actions, DIM_CUSTOMER.key)
