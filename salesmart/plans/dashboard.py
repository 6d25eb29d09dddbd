"""Build the management dashboard datasets in a format that any charting tool can consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from salesmart.analytics.rollups import dashboard_cube
from salesmart.analytics.trends import seasonality_index
from salesmart.functions.money import AMOUNT, percent, ratio
from salesmart.operators import reports
from salesmart.operators.described import DescribedFacts
from salesmart.operators.joins import union_all
from salesmart.plans.reporting import build_reports, fact_sums
from salesmart.schema import Star
from salesmart.sources.releases import publish_tables
from salesmart.sources.scratch import temporary_tables

VISUALS = "dashboard_visuals"
CUBE = "dashboard_cube"


def _to_visual_rows(
    visual_name: str,
    df: DataFrame,
    label_col: str | None = None,
    series_col: str | None = None,
) -> DataFrame:
    """Unpivot to one row per data point and measure, treating all non-axis columns as measures."""
    axes = {"label": label_col, "series": series_col}
    measures = [column for column in df.columns if column not in axes.values()]
    points = df.select(
        lit(visual_name).alias("visual"),
        *(
            (col(column) if column else lit(None)).cast("string").alias(axis)
            for axis, column in axes.items()
        ),
        *(col(column).cast(AMOUNT) for column in measures),
    )
    return points.unpivot(["visual", *axes], measures, "measure", "value")


def _with_margin(totals: DataFrame) -> DataFrame:
    return totals.withColumn("margin_pct", percent(col("profit"), col("revenue")))


def _with_month_label(series: DataFrame) -> DataFrame:
    return series.withColumn("month", format_string("%04d-%02d", "year", "month")).drop(
        "year"
    )


def dashboard_visuals(star: Star) -> DataFrame:
    """Return all dashboard metrics as ``visual``, ``label``, ``series``, ``measure``, ``value``.

    The visuals cover headline KPIs, growth, performance by region, product and customer,
    loss-making sub-categories, and seasonality.
    """
    aggregates = fact_sums(star)
    return build_visuals_from_reports(
        build_reports(star, sums=aggregates), star, aggregates
    )


def build_visuals_from_reports(
    standard_reports: Mapping[str, DataFrame],
    star: Star,
    aggregates: Mapping[str, Star],
    described: DescribedFacts | None = None,
) -> DataFrame:
    """Build the ``dashboard_visuals`` output from existing reports and ``fact_sums`` aggregates."""
    headline_kpis = _with_margin(standard_reports["global_kpis"]).withColumn(
        "avg_order_amount", ratio(col("revenue"), col("orders"))
    )
    region_category_sales = _with_margin(standard_reports["sales_by_region_category"])
    subcategory_totals = reports.totals_by(
        aggregates["product_id"], "product_id", star.products, "sub_category"
    )
    top_category_products = standard_reports["top_products_per_category"]
    sales_star = described.summed_star("date_id", "product_id") if described else star
    seasonality = seasonality_index(sales_star).select(
        "category", "month", "avg_revenue"
    )
    return union_all(
        [
            _to_visual_rows("headline", headline_kpis),
            _to_visual_rows(
                "period_growth", reports.period_growth(aggregates["date_id"])
            ),
            _to_visual_rows("yearly_growth", standard_reports["growth_yoy"], "year"),
            _to_visual_rows(
                "monthly_growth",
                _with_month_label(standard_reports["growth_mom"]),
                "month",
            ),
            _to_visual_rows(
                "monthly_trend",
                _with_month_label(standard_reports["moving_average"]),
                "month",
            ),
            _to_visual_rows("seasonality", seasonality, "month", "category"),
            _to_visual_rows(
                "region_by_category", region_category_sales, "region", "category"
            ),
            _to_visual_rows(
                "sub_category_profit", _with_margin(subcategory_totals), "sub_category"
            ),
            _to_visual_rows(
                "top_products", standard_reports["top_products"], "product_name"
            ),
            _to_visual_rows(
                "category_leaders", top_category_products, "product_name", "category"
            ),
            _to_visual_rows(
                "top_customers",
                standard_reports["top_customers"],
                "customer_name",
                "segment",
            ),
            _to_visual_rows(
                "segment_baskets", standard_reports["basket_by_segment"], "segment"
            ),
            _to_visual_rows(
                "segment_customers", reports.customer_share_by_segment(star), "segment"
            ),
        ]
    )


@temporary_tables()
def refresh_dashboard(star: Star, root: str) -> DataFrame:
    """Atomically replace the data for all visuals and return the published table."""
    return publish_tables(
        {VISUALS: dashboard_visuals(star).hint("rebalance")}, root
    ).read(VISUALS)


@temporary_tables()
def refresh_cube(star: Star, root: str) -> DataFrame:
    """Replace the cube used by the dashboard filters and return the published table."""
    return publish_tables({CUBE: dashboard_cube(star)}, root).read(CUBE)
