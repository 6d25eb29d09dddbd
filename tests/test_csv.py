"""Tests for reading raw exports and round-tripping clean CSV. Malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from salesmart.schema import LINE_COLUMNS, RAW_FILES_SCHEMA
from salesmart.session import settings
from salesmart.sources.csv import (
    folder_lines,
    read_clean_csv,
    read_raw_csv,
    split_fields,
    split_files_into_lines,
    write_clean_csv,
)
from tests.shop import RECORDS, build_export_bytes
from tests.support import assert_same_rows, get_executed_plan, create_dataframe, line

SPECIAL_CHARS = ['"', ",", " ", "\\", "a", "\r", "\0", "#", "\t", "\x85", "é", "'"]


def stored(spark, *contents):
    files = [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "content": content}
        for file_id, content in enumerate(contents, start=1)
    ]
    return create_dataframe(spark, files, RAW_FILES_SCHEMA)


def test_read_raw_csv_preserves_accents_quotes_and_short_postal_codes(
    spark, shop_export
):
    first_row = read_raw_csv(spark, shop_export).first()
    assert first_row.customer_name == "Zoé Marsh"
    assert first_row.product_name == 'Table 48", oak'
    assert (first_row.postal_code, first_row.sales) == ("1970", "100.005")


def test_schema_inference_reads_postal_codes_as_integers(spark, shop_export):
    assert (
        dict(read_raw_csv(spark, shop_export, infer=True).dtypes)["postal_code"]
        == "int"
    )


def test_only_configured_null_tokens_are_read_as_null(spark, tmp_path):
    path = str(tmp_path / "lines")
    write_clean_csv(
        create_dataframe(spark, [line(1, city="N/A", state="NULL", ship_mode="")]), path
    )
    default_df = read_clean_csv(spark, path)
    null_tokens_df = read_clean_csv(spark, path, null_tokens=["N/A"])
    assert default_df.select("city", "state", "ship_mode").first() == (
        "N/A",
        "NULL",
        None,
    )
    assert null_tokens_df.select("city", "state", "sales").first() == (
        None,
        "NULL",
        100,
    )
    assert null_tokens_df.dtypes == default_df.dtypes


@pytest.mark.parametrize("read", [read_raw_csv, read_clean_csv, folder_lines])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "content",
    [
        build_export_bytes(RECORDS[1] + ",extra"),
        build_export_bytes(RECORDS[1]).replace(b"City,State", b"State,City"),
    ],
    ids=["extra field", "swapped headings"],
)
def test_strict_read_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "export.csv").write_bytes(content)
    with pytest.raises(ValueError, match="line [12] of export.csv is malformed"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_clean_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "lines")
    alphabet = [*SPECIAL_CHARS, "\n", "\r\n", "😀", "\u2028", "\ufeff"]
    rows = [
        line(row_id, city="".join(rng.choices(alphabet, k=rng.randrange(1, 5))))
        for row_id in range(3000)
    ]
    rows.append(
        line(
            -1, order_date="0001-01-01", ship_date=None, sales="0.0001", profit="-1e13"
        )
    )
    lines_df = create_dataframe(spark, rows)
    write_clean_csv(lines_df, path)
    assert_same_rows(read_clean_csv(spark, path).collect(), lines_df.collect())


def test_single_file_is_split_and_multiline_values_require_line_breaks_option(
    spark, tmp_path
):
    lines_df = create_dataframe(
        spark, [*map(line, range(99)), line(99, product_name="two\nlines")]
    ).coalesce(1)
    (csv_path,) = Path(write_clean_csv(lines_df, str(tmp_path))).glob("*.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        default_df = read_clean_csv(spark, str(csv_path))
        assert default_df.rdd.getNumPartitions() > 3
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            default_df.count()
    assert_same_rows(
        read_clean_csv(spark, str(csv_path), line_breaks=True).collect(),
        lines_df.collect(),
    )


@examples(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text(SPECIAL_CHARS, max_size=3), min_size=21, max_size=21),
        min_size=1,
        max_size=10,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_stdlib_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    parsed_df = split_fields(
        split_files_into_lines(stored(spark, build_export_bytes(buffer.getvalue())))
    )
    expected = [
        (line_no, *(v or None for v in record))
        for line_no, record in enumerate(records, 2)
    ]
    assert_same_rows(parsed_df.select("line_no", *LINE_COLUMNS).collect(), expected)


def test_malformed_lines_retain_raw_text_and_line_numbers(spark):
    valid = RECORDS[1]
    malformed = [
        valid + ",",
        valid.replace("Handset", '5" Handset'),
        valid.replace("Handset", '"Handset'),
    ]
    parsed_df = split_fields(
        split_files_into_lines(stored(spark, build_export_bytes("", *malformed, valid)))
    )
    assert_same_rows(
        parsed_df.select("line_no", "row_id", "malformed_line").collect(),
        [
            (3, None, malformed[0]),
            (4, None, malformed[1]),
            (5, None, malformed[2]),
            (6, "2", None),
        ],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    contents = [
        build_export_bytes(*RECORDS * 30, "", *RECORDS, line_end="\r\n"),
        build_export_bytes(*RECORDS),
    ]
    for file_id, content in enumerate(contents, start=1):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    expected = split_files_into_lines(stored(spark, *contents)).collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_same_rows(folder_lines(spark, str(tmp_path)).collect(), expected)


def test_large_stored_file_is_scanned_once_and_parsed_in_parallel(spark, tmp_path):
    stored(spark, b"line\n" * 50_000).write.parquet(str(tmp_path / "files"))
    lines_df = split_files_into_lines(spark.read.parquet(str(tmp_path / "files")))
    assert get_executed_plan(lines_df).count("FileScan") == 1
    line_numbers, partition_ids = zip(
        *lines_df.select("line_no", spark_partition_id()).collect()
    )
    assert (
        sorted(line_numbers) == list(range(1, 50_002)) and len(set(partition_ids)) > 1
    )
