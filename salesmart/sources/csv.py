"""CSV I/O for raw Latin-1 exports and the cleaned UTF-8 extract that the load job reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    dense_rank,
    floor,
    from_csv,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from salesmart.functions.text import is_full_match, fail_on_invalid_cast
from salesmart.schema import (
    LINE_COLUMNS,
    LINE_HEADERS,
    LINE_TYPES,
    LONG,
    TEXT,
    TEXT_FIELDS_SCHEMA,
)
from salesmart.session import fixed_partition_count
from salesmart.sources.folders import Folder, escape_glob
from salesmart.sources.scratch import materialize

RAW_ENCODING = "ISO-8859-1"

# Source file and line number of a record. The cleaning job writes these before the data columns.
LINEAGE_HEADERS = {"file_id": "File ID", "line_no": "Line No"}
_HEADERS = LINEAGE_HEADERS | LINE_HEADERS

# Quotes are escaped by doubling and backslashes are literal. Without the second option the parser
# would drop NUL characters inside quotes.
_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Column pruning is disabled so that a malformed record fails even a job that only counts rows.
_STRICT_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",
    **_DIALECT,
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_COLUMNS) - 1}}}"

# The subfolder that holds the latest extract.
CURRENT_DIR = "current"
# Marker file indicating that the CSV files in its folder may contain multiline values.
_LINE_BREAKS = "_LINE_BREAKS"

# Multiline CSV files are not splittable (one task reads each), so cap the records per file.
_LINES_PER_FILE = 1_000_000
# Chunk size for distributing the lines of files stored in a table across tasks.
_LINES_PER_CHUNK = 4096


def _require_path(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no input at {path}")


def _nullify_tokens(name: str, null_tokens: Sequence[str]) -> Column:
    return when(~col(name).isin(*null_tokens), col(name)) if null_tokens else col(name)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    encoding: str = RAW_ENCODING,
    infer: bool = False,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read an export file or folder into the fields of ``split_fields``. Fail on malformed lines.

    Only empty fields and ``null_tokens`` are read as null. ``infer`` enables schema inference,
    which strips leading zeros from postal codes; use it only for profiling.
    """
    _require_path(spark, path)
    if infer:
        reader = spark.read.options(
            **_STRICT_READ_OPTIONS, encoding=encoding, inferSchema=True
        )
        return reader.csv(path).toDF(*LINE_COLUMNS)
    lines_df = folder_lines(spark, path, encoding)
    text = col("text")
    is_header = replace(text, lit('"')) == ",".join(LINE_HEADERS.values())
    is_valid = when(col("line_no") == 1, is_header).otherwise(
        is_full_match(text, f"|{_RECORD_PATTERN}")
    )
    if invalid_row := lines_df.filter(~is_valid).first():
        raise ValueError(
            f"line {invalid_row.line_no} of {invalid_row.file_name} is malformed"
        )
    columns = (_nullify_tokens(name, null_tokens).alias(name) for name in LINE_COLUMNS)
    return split_fields(lines_df).select(*columns)


def _resolve_extract_path(spark: SparkSession, path: str) -> str:
    """Return the ``write_clean_csv`` output folder, or ``path`` for a plain file or folder."""
    _require_path(spark, path)
    names = Folder(spark, path).names()
    if all(name.startswith("_") for name in names):
        raise FileNotFoundError(f"no complete extract at {path}")
    return f"{path}/{CURRENT_DIR}" if CURRENT_DIR in names else path


def write_clean_csv(lines_df: DataFrame, path: str) -> str:
    """Overwrite ``<path>/current`` with UTF-8 CSV files with headers, and return that folder.

    The files are staged first, so a failed write leaves the previous extract intact and exposes no
    partial output. See ``Folder.replacing`` for how the previous files are handled.
    """
    with Folder(lines_df.sparkSession, path).replacing(CURRENT_DIR) as staging:
        lines_df.toDF(*(_HEADERS[name] for name in lines_df.columns)).write.options(
            header=True,
            encoding="UTF-8",
            lineSep="\n",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_LINES_PER_FILE,
            **_DIALECT,
        ).csv(staging.path)
        staging.create_file(_LINE_BREAKS, b"")
    return f"{path}/{CURRENT_DIR}"


def read_clean_csv(
    spark: SparkSession,
    path: str,
    with_origin: bool = False,
    line_breaks: bool = False,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a clean CSV with the declared schema. Fail on a header mismatch or an invalid value.

    ``with_origin`` expects the lineage columns that the cleaning job adds. Large files are split
    across tasks unless ``line_breaks`` or the writer's marker file enables multiline parsing.
    Without it, an embedded line break produces a record with too few fields and fails the read.
    """
    path = _resolve_extract_path(spark, path)
    types = (dict.fromkeys(LINEAGE_HEADERS, LONG) if with_origin else {}) | LINE_TYPES
    schema = StructType(
        [
            StructField(_HEADERS[name], TEXT if null_tokens else types[name])
            for name in types
        ]
    )
    line_breaks = line_breaks or _LINE_BREAKS in Folder(spark, path).names()
    reader = spark.read.schema(schema).options(
        **_STRICT_READ_OPTIONS, multiLine=line_breaks
    )
    df = reader.csv(path).toDF(*types)
    if not null_tokens:
        return df
    columns = {name: _nullify_tokens(name, null_tokens) for name in types}
    return df.withColumns(
        {
            name: fail_on_invalid_cast(text.try_cast(types[name]), text, name)
            for name, text in columns.items()
        }
    )


def has_lineage_columns(spark: SparkSession, path: str) -> bool:
    """Return whether the header of a clean CSV starts with the lineage columns."""
    path = _resolve_extract_path(spark, path)
    headers = spark.read.options(header=True, **_DIALECT).csv(path).columns
    return headers[: len(LINEAGE_HEADERS)] == list(LINEAGE_HEADERS.values())


def split_files_into_lines(
    files_df: DataFrame, encoding: str = RAW_ENCODING
) -> DataFrame:
    """Split files stored as rows (``file_id``, ``file_name``, ``content``) into numbered lines.

    The input is scanned once. Lines are repartitioned in bounded chunks, so parsing stays balanced
    across tasks even when file sizes are skewed.
    """
    line_array = split(decode("content", encoding), r"\r?\n")
    chunk_id = floor(col("index") / _LINES_PER_CHUNK)
    return (
        files_df.select(
            "file_id", "file_name", posexplode(line_array).alias("index", "text")
        )
        .repartition(fixed_partition_count(files_df.sparkSession), "file_id", chunk_id)
        .select(
            "file_id",
            "file_name",
            (col("index").cast("long") + 1).alias("line_no"),
            "text",
        )
    )


def folder_lines(
    spark: SparkSession, path: str, encoding: str = RAW_ENCODING
) -> DataFrame:
    """Read the lines of all files in a folder, assigning file IDs in name order."""
    _require_path(spark, path)
    return read_file_lines(
        spark, [path], dense_rank().over(Window.orderBy("file_path")), encoding
    )


def scanned_file_name() -> Column:
    """Return each row's source file name, decoded from Spark's percent-encoded metadata."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def read_file_lines(
    spark: SparkSession,
    paths: Sequence[str],
    file_id: Column,
    encoding: str = RAW_ENCODING,
) -> DataFrame:
    """Read files into numbered lines, with the same schema as ``split_files_into_lines``.

    The ``file_id`` expression can reference the ``file_path`` column.

    Files can be of any size: Spark reads them in blocks, and each line number is the position in
    the block plus the line count of the file's preceding blocks. The windows process only one row
    per block, and Spark already lists all blocks to plan the scan.
    """
    block_keys = ["file_path", "block_start"]
    text = regexp_replace(decode(col("value").cast("binary"), encoding), r"\r\z", "")
    lines_df = materialize(
        spark.read.text(
            [escape_glob(str(path)) for path in paths], lineSep="\n"
        ).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("block_start"),
            scanned_file_name().alias("file_name"),
            monotonically_increasing_id().alias("ordinal"),
            text.alias("text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    block_offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("ordinal").alias("last_ordinal"))
        .select(
            *block_keys,
            (cumulative_lines - col("last_ordinal")).alias("shift"),
            file_id.cast("long").alias("file_id"),
        )
    )
    line_no = col("ordinal") + col("shift")
    return lines_df.join(materialize(block_offsets_df), block_keys).select(
        "file_id", "file_name", line_no.alias("line_no"), "text"
    )


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines into the 21 string fields, skipping headers and empty lines.

    A line without exactly 21 well-formed fields keeps its text in ``malformed_line`` and gets null
    fields. Lines are validated first because Spark's parser accepts stray and unclosed quotes.
    """
    text = col("text")
    is_well_formed = col("well_formed")
    lineage_cols = [name for name in lines_df.columns if name != "text"]
    is_record = (col("line_no") > 1) & (text != "")
    # Repeating the condition keeps a caller's filters from being pushed down onto header rows.
    return (
        lines_df.filter(is_record)
        .withColumn("well_formed", is_record & is_full_match(text, _RECORD_PATTERN))
        .select(
            *lineage_cols,
            from_csv(
                when(is_well_formed, text), TEXT_FIELDS_SCHEMA.toDDL(), _DIALECT
            ).alias("fields"),
            when(~is_well_formed, text).alias("malformed_line"),
        )
        .select(*lineage_cols, "fields.*", "malformed_line")
    )
