"""Schema definitions for the extracts and the warehouse.

One ``TableSpec`` per warehouse table drives its DDL, casts and constraint checks, keeping all
three in sync.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
SOURCE_AMOUNT = DecimalType(18, 4)
STORED_AMOUNT = DecimalType(12, 2)

# Order line columns in file order: (name, CSV header, data type after cleaning).
_LINE_LAYOUT = (
    ("row_id", "Row ID", LONG),
    ("order_id", "Order ID", TEXT),
    ("order_date", "Order Date", DATE),
    ("ship_date", "Ship Date", DATE),
    ("ship_mode", "Ship Mode", TEXT),
    ("customer_id", "Customer ID", TEXT),
    ("customer_name", "Customer Name", TEXT),
    ("segment", "Segment", TEXT),
    ("country", "Country", TEXT),
    ("city", "City", TEXT),
    ("state", "State", TEXT),
    ("postal_code", "Postal Code", TEXT),
    ("region", "Region", TEXT),
    ("product_id", "Product ID", TEXT),
    ("category", "Category", TEXT),
    ("sub_category", "Sub-Category", TEXT),
    ("product_name", "Product Name", TEXT),
    ("sales", "Sales", SOURCE_AMOUNT),
    ("quantity", "Quantity", INT),
    ("discount", "Discount", SOURCE_AMOUNT),
    ("profit", "Profit", SOURCE_AMOUNT),
)

# Categorical values allowed by the data dictionary.
ACCEPTED_VALUES = {
    "segment": ("Consumer", "Corporate", "Home Office"),
    "category": ("Furniture", "Office Supplies", "Technology"),
    "region": ("East", "West", "Central", "South"),
    "ship_mode": ("Standard Class", "Second Class", "First Class", "Same Day"),
}

POSTAL_WIDTH = 5

# ADDRESS_COLUMNS is the join key from order lines to dim_region, which also stores the country.
ADDRESS_COLUMNS = ("region", "state", "city", "postal_code")
LOCATION_COLUMNS = (*ADDRESS_COLUMNS, "country")


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, data_type) for name, data_type in fields])


LINE_COLUMNS = tuple(name for name, _, _ in _LINE_LAYOUT)
LINE_HEADERS = {name: header for name, header, _ in _LINE_LAYOUT}
LINE_TYPES = {name: data_type for name, _, data_type in _LINE_LAYOUT}

LINES_SCHEMA = _struct(*LINE_TYPES.items())
TEXT_FIELDS_SCHEMA = _struct(*((name, TEXT) for name in LINE_COLUMNS))
RAW_LINES_SCHEMA = _struct(
    ("row_id", LONG), *((name, TEXT) for name in LINE_COLUMNS[1:])
)
RAW_FILES_SCHEMA = _struct(
    ("file_id", LONG), ("file_name", TEXT), ("content", BinaryType())
)
LINE_CHANGES_SCHEMA = _struct(
    ("change_id", LONG),
    ("change_type", TEXT),
    ("changed_at", TimestampNTZType()),
    ("sent_at", TimestampNTZType()),
    *LINE_TYPES.items(),
)


@dataclass(frozen=True)
class ColumnSpec:
    """A warehouse column and its constraints. ``parent`` is the table a foreign key references."""

    name: str
    type: DataType
    max_length: int | None = None
    nullable: bool = False
    unique: bool = False
    parent: str | None = None
    default: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return _struct(*((column.name, column.type) for column in self.columns))


DIM_DATE = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_id", LONG, unique=True),
        ColumnSpec("full_date", DATE, unique=True),
        ColumnSpec("year", INT),
        ColumnSpec("quarter", INT),
        ColumnSpec("month", INT),
        ColumnSpec("month_name", TEXT, 20),
        ColumnSpec("day", INT),
        ColumnSpec("day_of_week", TEXT, 10),
        ColumnSpec("is_weekend", BooleanType()),
    ),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        ColumnSpec("customer_id", TEXT, 20, unique=True),
        ColumnSpec("customer_name", TEXT, 100),
        ColumnSpec("segment", TEXT, 50),
    ),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        ColumnSpec("product_id", TEXT, 20, unique=True),
        ColumnSpec("product_name", TEXT, 200),
        ColumnSpec("category", TEXT, 50),
        ColumnSpec("sub_category", TEXT, 50),
    ),
)
DIM_REGION = TableSpec(
    "dim_region",
    (
        ColumnSpec("region_id", LONG, unique=True),
        ColumnSpec("region", TEXT, 50),
        ColumnSpec("state", TEXT, 50),
        ColumnSpec("city", TEXT, 100),
        ColumnSpec("postal_code", TEXT, 10, nullable=True),
        ColumnSpec("country", TEXT, 50),
    ),
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        ColumnSpec("sales_id", LONG, unique=True),
        ColumnSpec("order_id", TEXT, 20),
        ColumnSpec("date_id", LONG, parent="dim_date"),
        ColumnSpec("customer_id", TEXT, 20, parent="dim_customer"),
        ColumnSpec("product_id", TEXT, 20, parent="dim_product"),
        ColumnSpec("region_id", LONG, parent="dim_region"),
        ColumnSpec("ship_mode", TEXT, 30, nullable=True),
        ColumnSpec("sales_amount", STORED_AMOUNT),
        ColumnSpec("quantity", INT),
        ColumnSpec("discount", DecimalType(5, 2), nullable=True, default=0),
        ColumnSpec("profit", STORED_AMOUNT),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
FOREIGN_KEYS = {
    column.name: column.parent for column in FACT_SALES.columns if column.parent
}


def _line_constraints() -> tuple[ColumnSpec, ...]:
    specs_by_name = {
        column.name: column for table in STAR_TABLES for column in table.columns
    }
    for name, warehouse_name in {
        "order_date": "full_date",
        "sales": "sales_amount",
    }.items():
        specs_by_name[name] = replace(specs_by_name[warehouse_name], name=name)
    return tuple(specs_by_name[name] for name in LINE_COLUMNS if name in specs_by_name)


# Warehouse constraints for each stored order line column, using the source column names.
LINE_CONSTRAINTS = _line_constraints()

TABLE_SCHEMAS = {
    "raw_files": RAW_FILES_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "order_lines": LINES_SCHEMA,
    "branch_lines": LINES_SCHEMA,
    "line_changes": LINE_CHANGES_SCHEMA,
    "staged_facts": FACT_SALES.schema,
    **{table.name: table.schema for table in STAR_TABLES},
}


class Star:
    """The five star schema tables, loaded lazily so a job opens only the ones it uses."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self.table = cache(open_table)

    @property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE.name)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER.name)

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT.name)

    @property
    def regions(self) -> DataFrame:
        return self.table(DIM_REGION.name)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_SALES.name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables keyed by name, dimensions first."""
        return {spec.name: self.table(spec.name) for spec in STAR_TABLES}

    def with_tables(self, **overrides: DataFrame) -> Star:
        """Return a new ``Star`` with the given tables replaced."""
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
