"""Compare sketch estimates with exact results on data large enough to force approximation."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from salesmart.analytics import sketches
from salesmart.queries import analytics, profiles
from tests.support import data_dir, run_duckdb_query, create_dataframe, line, texts


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    estimates = profiles.approx_column_cardinality(spark, folder).collect()
    assert len(estimates) == 21
    for name, non_null, estimate in estimates:
        counts_sql = f"SELECT count({name}), count(DISTINCT {name}) FROM order_lines"
        [(exact_non_null, exact_distinct)] = run_duckdb_query(folder, counts_sql)
        assert non_null == exact_non_null and close(estimate, exact_distinct)


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = create_dataframe(spark, [line(1, city="", state=None)]).select("city", "state")
    assert texts(sketches.approx_column_cardinality(df)) == [
        ("city", 1, 1),
        ("state", 0, 0),
    ]


def test_monthly_sketches_roll_up_to_yearly_and_grand_totals(spark, folder):
    exact_counts = run_duckdb_query(
        folder,
        """SELECT year, month, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM fact_sales JOIN dim_date USING (date_id) GROUP BY ROLLUP (year, month)""",
    )
    estimates = {
        row[:2]: row
        for row in analytics.approx_distinct_rollup(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for year, month, line_count, order_count, customer_count in exact_counts:
        row = estimates[year, month]
        assert row.lines == line_count
        assert close(row.approx_orders, order_count) and close(
            row.approx_customers, customer_count
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    groups = run_duckdb_query(
        folder,
        """SELECT segment, category, list(sales ORDER BY sales) FROM order_lines
        WHERE sales IS NOT NULL GROUP BY ALL""",
    )
    amounts = {(segment, category): values for segment, category, values in groups}
    estimates = profiles.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(amounts)
    for segment, category, percentile, line_count, amount in estimates:
        values, quantile = amounts[segment, category], percentile / 100
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        assert line_count == len(values) and min_rank <= max_rank
        assert max_rank >= math.floor((quantile - 0.005) * line_count)
        assert min_rank <= math.ceil((quantile + 0.005) * line_count)


def test_approx_quantiles_preserve_decimal_precision(spark):
    lines_df = create_dataframe(
        spark, [line(1, sales="99999999999999.9997", segment=None), line(2, sales=None)]
    )
    median_df = sketches.approx_amount_quantiles(lines_df, ["segment"], [50])
    assert texts(median_df) == [(None, 50, 1, "99999999999999.9997")]


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    estimates = profiles.heavy_hitters(spark, folder).collect()
    for name in ("customer_id", "product_id", "postal_code"):
        counts = dict(
            run_duckdb_query(
                folder, f"SELECT {name}, count({name}) FROM order_lines GROUP BY 1"
            )
        )
        total = sum(counts.values())
        found = {row.key_value: row for row in estimates if row.column_name == name}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= found.keys()
        for value, row in found.items():
            assert row.column_lines == total and counts[value] >= 0.004 * total
            assert abs(row.approx_lines - counts[value]) <= 0.001 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    per_mille = col("id") % 1000
    value = (
        when(per_mille < 333, "a third")
        .when(per_mille < 338, "")
        .when(per_mille < 341, "too rare")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(0, 500_000, 1, 7).select(
        when(col("id") < 400_000, value).alias("key")
    )
    found = {
        row.key_value: row for row in sketches.heavy_hitters(df, ["key"]).collect()
    }
    assert found.keys() == {"a third", ""}
    assert found[""].column_lines == 400_000
    assert found[""].approx_lines == pytest.approx(2000, abs=400)
    assert found["a third"].approx_lines == pytest.approx(133_200, abs=400)
