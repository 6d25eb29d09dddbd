"""Read Parquet tables from a data directory and manage typed tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import STAR_TABLES, TABLE_SCHEMAS, ColumnSpec, Star, TableSpec
from salesmart.session import run_concurrently


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using the table's declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    df = reader.parquet(f"{data_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions before expensive per-row work such as CSV parsing.

    A DataFrame with enough partitions to keep the cores busy is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() * 2 < parallelism
    return df.repartition(parallelism, F.hash(*df.columns)) if needs_repartition else df


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the five star schema tables from a data directory."""
    return Star(partial(read_table, spark, data_dir))


def read_catalog_star(spark: SparkSession, database: str) -> Star:
    """Read the five star schema tables from a catalog database."""
    return Star(lambda name: spark.table(f"{database}.{name}"))


def _column_ddl(column: ColumnSpec) -> str:
    default_clause = "" if column.default is None else f" DEFAULT {column.default}"
    return f"`{column.name}` {column.type.simpleString()}{default_clause}"


def _location_ddl(location: str | None) -> str:
    if location is None:
        return ""
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    return f" LOCATION '{escaped}'"


def create_table(
    spark: SparkSession, table_name: str, spec: TableSpec, location: str | None = None
) -> None:
    """Create an empty table with the spec's column types and defaults if it does not exist.

    Parquet tables do not enforce constraints, so ``operators.checks`` validates them from the
    same spec.
    """
    columns_ddl = ", ".join(_column_ddl(column) for column in spec.columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns_ddl}) USING parquet"
        + _location_ddl(location),
        args={"table": table_name},
    )


def create_star_schema(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database and the five star schema tables if they do not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)" + _location_ddl(location),
        args={"database": database},
    )
    for spec in STAR_TABLES:
        create_table(
            spark,
            f"{database}.{spec.name}",
            spec,
            location and f"{location}/{spec.name}",
        )


def append_table(df: DataFrame, table_name: str) -> None:
    """Append rows, matching columns by name. An omitted column gets its declared default."""
    df.sparkSession.sql(
        "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}",
        args={"table": table_name},
        rows=df,
    )


def refresh_tables(star: Star, database: str) -> None:
    """Overwrite the five catalog tables for tools that query the catalog.

    The refresh is not atomic across tables. Use a release to read a consistent snapshot.
    """
    writers = {
        f"{database}.{spec.name}": star.table(spec.name).select(*spec.names).write
        for spec in STAR_TABLES
    }
    run_concurrently(
        star.facts.sparkSession,
        [
            partial(writer.insertInto, table, overwrite=True)
            for table, writer in writers.items()
        ],
    )
