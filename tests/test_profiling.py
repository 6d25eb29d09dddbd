"""Test data profiling on the manually verified shop dataset."""

import logging

from salesmart.operators import profiling
from salesmart.plans.exploration import profile_export
from salesmart.sources.csv import read_raw_csv
from tests.support import table, texts


def test_null_counts_include_nan_and_empty_strings_but_not_whitespace(spark):
    df = table(
        spark,
        "id int, amount double, note string",
        [(1, float("nan"), ""), (2, None, " ")],
    )
    assert texts(profiling.null_counts(df)) == [("amount", 2), ("note", 1), ("id", 0)]


def test_duplicate_row_count_reports_groups_and_surplus_rows(spark):
    df = table(spark, "id int, note string", [(1, None), (2, None), (3, None), (4, "")])
    assert texts(profiling.duplicate_row_count(df)) == [(0, 0, 0)]
    assert texts(profiling.duplicate_row_count(df, ["note"])) == [(1, 3, 2)]


def test_profile_export_logs_and_stores_findings(spark, shop_export, caplog):
    with caplog.at_level(logging.INFO, "salesmart"):
        profile_df = profile_export(read_raw_csv(spark, shop_export))
    inferred_types = {
        row.column_name: row.inferred_type for row in profile_df.collect()
    }
    assert [
        inferred_types[name] for name in ("postal_code", "sales", "order_date")
    ] == [
        "integer",
        "decimal",
        "text",
    ]
    assert caplog.text.count("first lines:") == 5
    assert "code_length=4, lines=2" in caplog.text
    assert "state=North, city=Salem, postal_code=1970, first_row_id=1" in caplog.text
    assert "surplus_rows=0" in caplog.text
    assert "violating_keys=0" in caplog.text
    findings_df = spark.table("export_findings").filter(
        "finding = 'short postal codes' AND position = 1"
    )
    assert dict(texts(findings_df.select("field", "value")))["postal_code"] == "1970"
