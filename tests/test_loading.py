"""Tests for full and incremental loads: published output and reader isolation on failure."""

import pytest
from salesmart.operators.quality import check_constraints
from salesmart.plans import corrections, incremental, loading
from salesmart.schema import LINE_CHANGES_SCHEMA
from salesmart.sources.releases import open_release
from tests.shop import HEADER
from tests.support import change, create_dataframe, line, texts


def get_fact_metrics(metrics_dfs):
    fact_metrics = (
        df.filter("table_name = 'fact_sales'") for df in metrics_dfs.values()
    )
    return [
        texts(df.select("row_count", "max_key", "revenue"))[0] for df in fact_metrics
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_extract_from_external_tool(spark, tmp_path, line_breaks):
    record = line(
        1, order_date="2024-01-06 00:00:00", sales="957.5775000000001", profit="1e-04"
    )
    path = tmp_path / "extract.csv"
    path.write_bytes(f"{HEADER}\r\n{','.join(map(str, record.values()))}\r\n".encode())
    lines_df = loading.read_extract(spark, str(path), line_breaks)
    assert texts(
        lines_df.select("order_date", "customer_name", "postal_code", "sales", "profit")
    ) == [("2024-01-06", "Zoé Marsh", "01970", "957.5775", "0.0001")]


def test_apply_changes_rewrites_only_affected_buckets_and_ignores_stale_changes(
    spark, tmp_path
):
    root, other_bucket_row_id = str(tmp_path), 10**6
    initial_release = corrections.publish_lines(
        create_dataframe(
            spark,
            [line(1), line(2), line(other_bucket_row_id), line(other_bucket_row_id)],
        ),
        root,
    )
    latest_changes = [change(5, "delete", 1), change(6, "update", 2, quantity=6)]
    stale_changes = [change(3, "update", 1), change(4, "update", 2, quantity=4)]
    for changes in (latest_changes, stale_changes):
        updated_release = corrections.apply_changes(
            create_dataframe(spark, changes, LINE_CHANGES_SCHEMA), root
        )
        lines_df = corrections.current_lines(updated_release).select(
            "row_id", "quantity"
        )
        assert sorted(texts(lines_df)) == [(2, 6), (other_bucket_row_id, 1)]
    file_sets = [
        set(corrections.current_lines(release).inputFiles())
        for release in (initial_release, updated_release)
    ]
    assert len(file_sets[0] & file_sets[1]) == 1


def test_refresh_drops_empty_months_from_summary(spark, tmp_path):
    lines_df = create_dataframe(
        spark, [line(1, order_date="2024-01-31"), line(2, order_date="2024-02-01")]
    )
    initial_release = corrections.publish_monthly_summary(lines_df, str(tmp_path))
    changes_df = create_dataframe(
        spark, [change(1, "update", 1, order_date="2024-03-05")], LINE_CHANGES_SCHEMA
    )
    summary_df = corrections.refresh_changed_months(lines_df, changes_df, str(tmp_path))
    months = sorted(texts(summary_df.select("month_start", "rewritten")))
    assert months == [("2024-02-01", False), ("2024-03-01", True)]
    february_df = initial_release.read(corrections.MONTHLY_SUMMARY, {"2024-02-01"})
    assert set(february_df.inputFiles()) < set(summary_df.inputFiles())
