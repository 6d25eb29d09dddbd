"""Tests for type casting of raw exports and the file cleaning job, using synthetic bad records."""

import logging

import pytest
from salesmart.plans.file_cleaning import clean_files
from salesmart.sources.csv import folder_lines, read_raw_csv
from tests.shop import RECORDS, build_export_bytes
from tests.support import table, texts


def test_rejects_entire_invalid_file_with_reason(spark, tmp_path, caplog):
    valid_record, base_record = RECORDS[0], RECORDS[1]
    records_by_file = {
        "a.csv": [valid_record, base_record.replace("1/7/2014", "1/3/2014")],
        "b.csv": [valid_record, base_record + ",1"],
        "c.csv": [valid_record, base_record.replace("49.995", "N/A"), ","],
        "d.csv": [base_record.replace("1970", "")],
        "e.csv": [base_record.replace("1970", "123456")],
    }
    (tmp_path / "in").mkdir()
    for file_name, records in records_by_file.items():
        (tmp_path / "in" / file_name).write_bytes(build_export_bytes(*records))
    lines_df = folder_lines(spark, str(tmp_path / "in"))
    clean_files(lines_df.filter("file_name = 'a.csv'"), str(tmp_path / "out"))
    with caplog.at_level(logging.INFO, "salesmart"):
        result = clean_files(lines_df, str(tmp_path / "out"))

    lineage_df = result.lines.select("file_id", "line_no", "row_id")
    assert sorted(texts(lineage_df)) == [(1, 2, 1), (1, 3, 2)]
    assert sorted(texts(result.refused.drop("file_id"))) == [
        ("b.csv", 3, "not 21 well-formed fields", 1),
        ("c.csv", 3, "bad value in sales", 2),
        ("d.csv", 2, "missing postal code", 1),
        ("e.csv", 2, "postal code too long", 1),
    ]
    assert "check_name=ship_before_order, violations=1" in caplog.text
    assert "control_total=150.00" in caplog.text
