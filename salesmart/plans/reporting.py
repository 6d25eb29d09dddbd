"""Build and publish the standard reports from a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from salesmart.functions.money import MONEY, money_sum
from salesmart.operators.described import DescribedFacts
from salesmart.operators.joins import union_all
from salesmart.operators.reports import REPORTS
from salesmart.schema import Star
from salesmart.session import run_concurrently
from salesmart.sources.releases import Release, publish_tables
from salesmart.sources.scratch import materialize, temporary_tables

# Maps each foreign key to the reports that only need facts pre-aggregated by that key.
_PREAGGREGATED_REPORTS_BY_KEY = {
    "date_id": ("monthly_revenue", "growth_mom", "growth_yoy", "moving_average"),
    "product_id": ("top_products", "top_products_per_category"),
}


def summed_by(star: Star, key: str) -> Star:
    """Return the star with facts pre-aggregated by ``key`` so several reports share one scan."""
    agg_exprs = [F.sum(name).alias(name) for name in ("sales_amount", "profit")]
    return star.with_tables(
        fact_sales=materialize(star.facts.groupBy(key).agg(*agg_exprs))
    )


def fact_sums(
    star: Star, keys: Sequence[str] = tuple(_PREAGGREGATED_REPORTS_BY_KEY)
) -> dict[str, Star]:
    """Run ``summed_by`` concurrently for each key (date and product by default)."""
    aggregated_stars = run_concurrently(
        star.facts.sparkSession, [partial(summed_by, star, key) for key in keys]
    )
    return dict(zip(keys, aggregated_stars))


def build_reports(
    star: Star,
    names: Sequence[str] = tuple(REPORTS),
    sums: Mapping[str, Star] | None = None,
    described: DescribedFacts | None = None,
) -> dict[str, DataFrame]:
    """Build the named standard reports, sharing the ``fact_sums`` aggregates in ``sums``.

    If ``sums`` is omitted, facts are pre-aggregated only for keys that several reports use.
    Pass the star's enriched facts as ``described`` to reuse their joins and aggregates.
    """
    if unknown := set(names) - REPORTS.keys():
        raise ValueError(f"no such report: {', '.join(sorted(unknown))}")
    if sums is None:
        shared_keys = [
            key
            for key, reports in _PREAGGREGATED_REPORTS_BY_KEY.items()
            if len(set(reports) & set(names)) > 1
        ]
        sums = fact_sums(star, shared_keys)
    sources = {
        name: aggregated
        for key, aggregated in sums.items()
        for name in _PREAGGREGATED_REPORTS_BY_KEY[key]
    }
    builders = dict(REPORTS)
    if described:
        sources["sales_by_region_category"] = described.summed_star(
            "region_id", "product_id"
        )
        for name in ("global_kpis", "basket_by_segment"):
            builders[name] = partial(REPORTS[name], described=described)
    return {name: builders[name](sources.get(name, star)) for name in names}


@temporary_tables()
def publish_reports(
    star: Star, root: str, names: Sequence[str] = tuple(REPORTS)
) -> Release:
    """Atomically replace the named reports under ``root``, one table per report."""
    return publish_tables(build_reports(star, names), root)


def output_totals(name: str, df: DataFrame) -> DataFrame:
    """Return one row with a report's row count and total revenue (null if it has no such column)."""
    revenue = money_sum("revenue") if "revenue" in df.columns else lit(None).cast(MONEY)
    return df.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        revenue.alias("revenue_total"),
    )


def report_totals(release: Release) -> DataFrame:
    """Return each published report's row count and total revenue for reconciliation."""
    names = [name for name in REPORTS if name in release.tables]
    return union_all(output_totals(name, release.read(name)) for name in names)
