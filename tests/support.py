"""Shared test helpers for data directories, DuckDB, small DataFrames and result comparison."""

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.schema import LINES_SCHEMA, TABLE_SCHEMAS


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def run_duckdb_query(folder, query):
    """Run a DuckDB query against a data directory and return all rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(query).fetchall()


def line(row_id, **overrides):
    """Build an order line from defaults that pass every quality gate, then apply overrides."""
    return {
        "row_id": row_id,
        "order_id": f"O-{row_id}",
        "order_date": "2024-01-06",
        "ship_date": "2024-01-09",
        "ship_mode": "First Class",
        "customer_id": "C-1",
        "customer_name": "Zoé Marsh",
        "segment": "Consumer",
        "country": "Testland",
        "city": "Salem",
        "state": "Northshire",
        "postal_code": "01970",
        "region": "East",
        "product_id": "P-1",
        "category": "Furniture",
        "sub_category": "Tables",
        "product_name": "Table",
        "sales": "100",
        "quantity": 1,
        "discount": "0",
        "profit": "10",
    } | overrides


def change(
    change_id, change_type, row_id, at="2025-07-01 10:00", sent=None, **overrides
):
    """Build a CDC event for an order line. The payload of a delete contains only ``row_id``."""
    payload = {"row_id": row_id} if change_type == "delete" else line(row_id)
    header = {"change_id": change_id, "change_type": change_type}
    return header | {"changed_at": at, "sent_at": sent or at} | payload | overrides


_STRING_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def _to_arrow_table(rows, schema):
    def cast_value(value, field):
        parser = _STRING_PARSERS.get(field.dataType.typeName())
        return parser(str(value)) if parser and value is not None else value

    columns = [
        [cast_value(row.get(field.name), field) for row in rows] for field in schema
    ]
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_dataframe(spark, rows, schema=LINES_SCHEMA):
    """Create a DataFrame from dicts. Decimals, dates and timestamps may be given as strings."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def table(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def write_tables(folder, tables):
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def texts(df):
    """Collect rows as tuples, converting decimals and dates to strings for readable assertions."""
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in df.collect()
    ]


def _non_float_sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_non_float_sort_key)
        expected.sort(key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, folder):
    """Assert that a DataFrame matches DuckDB's result, in order if there is a final ORDER BY."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected, ordered="\nORDER BY" in query)


def get_executed_plan(df):
    """Return the physical plan as a string. After an action, it includes changes made by AQE."""
    return df._jdf.queryExecution().executedPlan().toString()
