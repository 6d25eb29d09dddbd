"""End-to-end tests for CLI command output and exit codes."""

import pytest

from salesmart.cli import main
from salesmart.schema import LINE_CHANGES_SCHEMA
from salesmart.sources.csv import read_clean_csv, write_clean_csv
from salesmart.sources.releases import open_release
from tests.shop import RECORDS, build_export_bytes
from tests.support import change, data_dir, create_dataframe, line


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_pipeline_from_raw_exports_to_reports(spark, command, tmp_path, capsys):
    exports_dir, clean_dir, warehouse_dir = (
        tmp_path / name for name in ("exports", "clean", "warehouse")
    )
    exports_dir.mkdir()
    (exports_dir / "1.csv").write_bytes(build_export_bytes(*RECORDS[2:]))
    (exports_dir / "2.csv").write_bytes(build_export_bytes(*RECORDS[:2]))
    assert command("run", exports_dir, clean_dir, warehouse_dir) == 0
    assert command("audit", warehouse_dir, "--source", clean_dir / "lines") == 0

    capsys.readouterr()
    assert command("report", warehouse_dir, "global_kpis", "top_products") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|1500.01|149.99|4|" in output and "|Bench|900.01|" in output

    write_clean_csv(create_dataframe(spark, [line(9)]), str(tmp_path / "more"))
    (tmp_path / "count.sql").write_text("SELECT max(sales_id) FROM fact_sales;")
    assert command("append", tmp_path / "more", warehouse_dir) == 0
    assert command("sql", warehouse_dir, tmp_path / "count.sql") == 0
    assert "|9|" in capsys.readouterr().out.replace(" ", "")


def test_profile_and_clean_accept_single_file(
    spark, command, shop_export, tmp_path, capsys
):
    assert command("profile", shop_export) == 0
    assert "|postal_code|integer|8|0|5|" in capsys.readouterr().out.replace(" ", "")
    assert command("profile", shop_export, "--naive-types") == 0
    assert "|postal_code|int|" in capsys.readouterr().out.replace(" ", "")
    assert command("clean", shop_export, tmp_path) == 0
    findings_df = open_release(spark, str(tmp_path)).read("cleaning_findings")
    assert findings_df.filter("field = 'control_total'").first().value == "1500.00"
    assert read_clean_csv(spark, str(tmp_path / "lines"), with_origin=True).count() == 8


def test_profile_counts_malformed_lines_and_fails_only_in_strict_mode(
    command, tmp_path, caplog
):
    # The last record is intentionally malformed.
    (tmp_path / "export.csv").write_bytes(build_export_bytes(*RECORDS, "cut,short"))
    assert command("profile", tmp_path) == 0
    assert "malformed: lines=1" in caplog.text
    assert command("profile", tmp_path, "--strict") == 1
    assert "line 10 of export.csv is malformed" in caplog.text


def test_named_query_writes_parquet_output(spark, command, tmp_path):
    assert (
        command(
            "query", data_dir("sf0.001"), "growth_yoy", "--output", tmp_path / "out"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "year",
        "revenue",
        "growth_pct",
    ]


def test_exports_parquet_tables_to_catalog(spark, command):
    assert command("export", data_dir("sf0.001"), "--catalog", "exported") == 0
    source_df = spark.read.parquet(f"{data_dir('sf0.001')}/fact_sales.parquet")
    assert spark.table("exported.fact_sales").count() == source_df.count()


@pytest.mark.parametrize("job", ["net-revenue", "daily-revenue"])
def test_follow_consumes_and_deduplicates_change_feed(spark, command, tmp_path, job):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "live")
    for change_id in (1, 1, 2):
        insert_df = create_dataframe(
            spark, [change(change_id, "insert", change_id)], LINE_CHANGES_SCHEMA
        )
        insert_df.write.mode("append").parquet(input_dir)
    assert command("follow", input_dir, output_dir, job, "--files-per-batch", 2) == 0
    assert (
        open_release(spark, output_dir).read(job.replace("-", "_")).first().lines == 2
    )
