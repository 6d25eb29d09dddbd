"""Read and write the warehouse tables in a relational database over JDBC."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import FACT_SALES, STAR_TABLES, TEXT, ColumnSpec, Star, TableSpec
from salesmart.session import is_local
from salesmart.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.salesmart.jdbc."
PASSWORD_ENV_VAR = "SALESMART_JDBC_PASSWORD"
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_MAX_ATTEMPTS = 3
# SQLSTATE classes for data exceptions (22) and integrity constraint violations (23).
_REJECTED_SQLSTATE_CLASSES = ("22", "23")
_DERBY_MAX_VARCHAR_LENGTH = 32672
# Derby cannot count Unicode code points, so this function calls ICU, which ships with Spark.
_DERBY_CODE_POINTS_DDL = f"""
    CREATE FUNCTION code_points(content VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))
    RETURNS INT LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT
    EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'
"""


class MissingSettingsError(ValueError):
    """The required JDBC connection settings are missing."""


class WriteRejectedError(ValueError):
    """The write was rolled back because of a constraint violation or a row count mismatch."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL with Spark's JDBC options. ``numPartitions`` limits parallel connections."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> Database:
        """Parse every ``spark.salesmart.jdbc.*`` setting as a JDBC option; ``url`` is required.

        The password can come from the environment instead, which keeps it off command lines.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        if not url:
            raise MissingSettingsError(
                f"set {SETTINGS_PREFIX}url to the database's JDBC URL"
            )
        if PASSWORD_ENV_VAR in os.environ:
            options.setdefault("password", os.environ[PASSWORD_ENV_VAR])
        return cls(url, options)

    @property
    def spark_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url}

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def embedded_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a new embedded Derby database, for local runs without a server.

    Executors in other processes cannot reach it, so a cluster must configure an external database.
    """
    if not is_local(spark):
        raise MissingSettingsError(
            f"set {SETTINGS_PREFIX}url to a database that executors can reach"
        )
    scratch_uri = urlparse(scratch_folder(spark, "database"))
    if scratch_uri.scheme in ("", "file"):
        location = f"{scratch_uri.path}/star"
        log_file = f"{scratch_uri.path}/derby.log"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_file
        )
    else:
        location = f"memory:{scratch_uri.path}"
    return {
        f"{SETTINGS_PREFIX}url": f"jdbc:derby:{location};create=true",
        f"{SETTINGS_PREFIX}numPartitions": "4",
    }


def session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, or a new embedded one if none is configured."""
    settings = spark.conf.getAll
    is_configured = any(name.startswith(SETTINGS_PREFIX) for name in settings)
    return Database.from_settings(
        settings if is_configured else embedded_settings(spark)
    )


def _partition_predicates(
    spark: SparkSession, database: Database, table: str, key: str
) -> list[str]:
    """Build predicates that split a table into even key ranges, using the database's sort order."""

    def to_sql_literal(value: object) -> str:
        return (
            str(value)
            if isinstance(value, int)
            else "'" + str(value).replace("'", "''") + "'"
        )

    stride = (
        _count_rows(spark, database, table)
        // int(database.spark_options["numPartitions"])
        + 1
    )
    ordered_sql = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}"
    # Derby does not support ORDER BY in a window, but preserves the order of a subquery.
    window = "" if database.is_derby else f"ORDER BY {key}"
    numbered_sql = f"SELECT {key}, ROW_NUMBER() OVER ({window}) AS place FROM ({ordered_sql}) ordered"
    bounds_sql = f"(SELECT place, {key} FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0) chosen"
    bounds = [
        to_sql_literal(value)
        for _, value in sorted(read_jdbc_table(spark, database, bounds_sql).collect())
    ]
    lower_predicates = ["1 = 1", *(f"{key} > {bound}" for bound in bounds)]
    upper_predicates = [
        *(f"({key} <= {bound} OR {key} IS NULL)" for bound in bounds),
        "1 = 1",
    ]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]


def read_jdbc_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a table, optionally range-partitioned on the integer or string ``partition_col``."""
    predicates = partition_col and _partition_predicates(
        spark, database, table, f'"{partition_col}"'
    )
    options = database.spark_options
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=options
    )


def _count_rows(spark: SparkSession, database: Database, table: str) -> int:
    return read_jdbc_table(
        spark, database, f"(SELECT COUNT(*) AS n FROM {table}) counted"
    ).first()[0]


def write_jdbc(
    df: DataFrame, database: Database, table: str, mode: str = "append"
) -> None:
    """Write rows, creating the table if needed. ``overwrite`` preserves the table definition."""
    options = database.spark_options | {"dbtable": table, "truncate": "true"}
    df.write.format("jdbc").options(**options).mode(mode).save()


def _truncate_table(df: DataFrame, database: Database, table: str) -> None:
    write_jdbc(df.limit(0), database, table, mode="overwrite")


def _write_with_retry(df: DataFrame, database: Database, table: str) -> None:
    """Load an empty table, truncating and retrying on a row count mismatch.

    A task that is lost after committing but before reporting success reruns and writes duplicates.
    """
    expected_count = df.count()
    for _ in range(_MAX_ATTEMPTS):
        write_jdbc(df, database, table)
        actual_count = _count_rows(df.sparkSession, database, table)
        if actual_count == expected_count:
            return
        _truncate_table(df, database, table)
    raise OSError(
        f"{actual_count} rows of {table} arrived in the database, but {expected_count} were sent"
    )


class _Transaction:
    """Runs SQL on a JDBC connection from the Spark driver, without moving rows through Spark."""

    def __init__(self, conn: JavaObject):
        self._link = conn
        self._catalogue = conn.getMetaData()

    def _address(self, name: str) -> tuple[None, str, str]:
        stores_uppercase = self._catalogue.storesUpperCaseIdentifiers()
        return None, self._link.getSchema(), name.upper() if stores_uppercase else name

    def has_table(self, table: str) -> bool:
        return _has_rows(self._catalogue.getTables(*self._address(table), None))

    def has_function(self, function: str) -> bool:
        return _has_rows(self._catalogue.getFunctions(*self._address(function)))

    def has_foreign_keys(self, table: str) -> bool:
        return _has_rows(self._catalogue.getImportedKeys(*self._address(table)))

    def run(self, statements: Iterable[str]) -> None:
        for statement in statements:
            try:
                self._link.createStatement().execute(statement)
            except Py4JJavaError as exc:
                cause = exc.java_exception
                sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
                if sql_state and sql_state.startswith(_REJECTED_SQLSTATE_CLASSES):
                    raise WriteRejectedError(cause.getMessage()) from exc
                raise

    def fact_totals(self) -> tuple[int, Decimal]:
        """Return the fact row count and total revenue, including this transaction's changes."""
        revenue_sql = 'COALESCE(SUM(CAST("sales_amount" AS DECIMAL(31, 2))), 0)'
        statement = f"SELECT COUNT(*), {revenue_sql} FROM {FACT_SALES.name}"
        with closing(
            self._link.createStatement().executeQuery(statement)
        ) as result_set:
            result_set.next()
            return result_set.getLong(1), Decimal(result_set.getString(2))


def _has_rows(result_set: JavaObject) -> bool:
    with closing(result_set):
        return result_set.next()


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[_Transaction]:
    """Open a transaction that commits if the block succeeds and rolls back otherwise."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.options.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as conn:
        conn.setAutoCommit(False)
        try:
            yield _Transaction(conn)
            conn.commit()
        finally:
            conn.rollback()


def _needs_length_column(column: ColumnSpec, database: Database) -> bool:
    """Return whether a key must include its length, as Derby comparisons ignore trailing spaces."""
    return (
        database.is_derby
        and column.type == TEXT
        and bool(column.unique or column.parent)
    )


def _key_ddl(column: ColumnSpec, database: Database) -> str:
    length_sql = (
        f', "{column.name}_length"' if _needs_length_column(column, database) else ""
    )
    return f'("{column.name}"{length_sql})'


def _column_ddl(table: str, column: ColumnSpec, database: Database) -> Iterator[str]:
    name = f'"{column.name}"'
    max_length = column.max_length
    default = "" if column.default is None else f" DEFAULT {column.default}"
    options = default + ("" if column.nullable else " NOT NULL")
    if column.type != TEXT:
        yield f"{name} {column.type.simpleString()}{options}"
    elif not database.is_derby:
        yield f"{name} VARCHAR({max_length}){options}"
    else:
        # Derby counts UTF-16 code units (up to two per character) and truncates excess trailing
        # spaces. Oversize the column and enforce the character limit with a CHECK constraint.
        yield f"{name} VARCHAR({2 * max_length + 1}){options}"
        yield f"CONSTRAINT {table}_{column.name}_max_length CHECK (code_points({name}) <= {max_length})"
    if _needs_length_column(column, database):
        yield f'"{column.name}_length" INT NOT NULL GENERATED ALWAYS AS (LENGTH({name}))'


def table_ddl(spec: TableSpec, database: Database) -> str:
    """Build the CREATE TABLE statement with types, lengths, defaults, NOT NULL and primary key."""
    clauses = [
        clause
        for column in spec.columns
        for clause in _column_ddl(spec.name, column, database)
    ]
    primary_key = _key_ddl(spec.columns[0], database)
    return f"CREATE TABLE {spec.name} ({', '.join(clauses)}, PRIMARY KEY {primary_key})"


def _key_constraints_ddl(spec: TableSpec, database: Database) -> Iterator[str]:
    for column in spec.columns[1:]:
        add_constraint_sql = (
            f"ALTER TABLE {spec.name} ADD CONSTRAINT {spec.name}_{column.name}"
        )
        key = _key_ddl(column, database)
        if column.unique:
            yield f"{add_constraint_sql}_key UNIQUE {key}"
        if column.parent:
            yield f"{add_constraint_sql}_parent FOREIGN KEY {key} REFERENCES {column.parent}"


def _create_tables(transaction: _Transaction, database: Database) -> None:
    if database.is_derby and not transaction.has_function("code_points"):
        transaction.run([_DERBY_CODE_POINTS_DDL])
    missing_tables = [
        spec for spec in STAR_TABLES if not transaction.has_table(spec.name)
    ]
    transaction.run(table_ddl(spec, database) for spec in missing_tables)


def _add_key_constraints(transaction: _Transaction, database: Database) -> None:
    """Add the unique and foreign key constraints if missing. They are always created together."""
    if not transaction.has_foreign_keys(FACT_SALES.name):
        for spec in STAR_TABLES:
            transaction.run(_key_constraints_ddl(spec, database))


def create_star(spark: SparkSession, database: Database) -> None:
    """Create the five star schema tables and their constraints if they do not exist."""
    with _transaction(spark, database) as transaction:
        _create_tables(transaction, database)
        _add_key_constraints(transaction, database)


def _copy_statement(spec: TableSpec, staging_table: str, database: Database) -> str:
    def build_select_expr(column: ColumnSpec) -> str:
        # Spark stages strings in Derby as CLOB. Cast to the widest VARCHAR to avoid truncation.
        if database.is_derby and column.type == TEXT:
            return f'CAST("{column.name}" AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))'
        return f'"{column.name}"'

    column_list = ", ".join(f'"{name}"' for name in spec.names)
    select_list = ", ".join(map(build_select_expr, spec.columns))
    return f"INSERT INTO {spec.name} ({column_list}) SELECT {select_list} FROM {staging_table}"


@contextmanager
def _staging_table(df: DataFrame, spec: TableSpec, database: Database) -> Iterator[str]:
    """Load ``df`` into a new unconstrained staging table, yield its name and drop it on exit."""
    table = f"{spec.name}_{uuid4().hex[:12]}"
    typed_df = df.to(spec.schema)
    write_jdbc(typed_df.limit(0), database, table, mode="errorifexists")
    try:
        _write_with_retry(typed_df, database, table)
        yield table
    finally:
        with _transaction(df.sparkSession, database) as transaction:
            transaction.run([f"DROP TABLE {table}"])


def write_star(
    star: Star,
    database: Database,
    strict: bool = False,
    expected_fact_count: int | None = None,
) -> Decimal:
    """Atomically overwrite the five star schema tables and return the total revenue loaded.

    Spark tasks load staging tables in parallel. A single database transaction then creates missing
    tables, empties all five (facts first) and reloads them (facts last). ``strict`` also adds the
    foreign and unique keys, so orphan rows and duplicate dates are rejected from then on.

    Raises ``WriteRejectedError`` on a constraint violation, or if the loaded fact count differs
    from ``expected_fact_count``, which defaults to the row count of ``star.facts``. After any
    failure or interruption, readers still see the previous data.
    """
    if expected_fact_count is None:
        expected_fact_count = star.facts.count()
    with ExitStack() as stack:
        staging_tables = {
            spec: stack.enter_context(
                _staging_table(star.table(spec.name), spec, database)
            )
            for spec in STAR_TABLES
        }
        transaction = stack.enter_context(
            _transaction(star.facts.sparkSession, database)
        )
        _create_tables(transaction, database)
        transaction.run(f"DELETE FROM {spec.name}" for spec in reversed(STAR_TABLES))
        if strict:
            _add_key_constraints(transaction, database)
        transaction.run(
            _copy_statement(spec, table, database)
            for spec, table in staging_tables.items()
        )
        fact_count, revenue = transaction.fact_totals()
        if fact_count != expected_fact_count:
            raise WriteRejectedError(
                f"the database holds {fact_count} facts instead of {expected_fact_count}"
            )
        log.info("committing %d facts with a revenue of %s", fact_count, revenue)
    return revenue


def read_jdbc_star(spark: SparkSession, database: Database) -> Star:
    """Read the star schema from a database, range-partitioning each table on its primary key."""
    specs = {spec.name: spec for spec in STAR_TABLES}
    return Star(
        lambda name: read_jdbc_table(spark, database, name, specs[name].key)[
            specs[name].names
        ]
    )
