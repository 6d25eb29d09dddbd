"""Append-only ingestion jobs: land files, validate changes, enrich lines and match corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import AMOUNT, total
from salesmart.functions.text import is_full_match
from salesmart.operators.checks import violates_any_rule, measure_rules, required_rules
from salesmart.operators.modelling import lookup_region_key, build_key_lookup
from salesmart.operators.quality import REQUIRED_LINE_COLUMNS
from salesmart.schema import (
    ADDRESS_COLUMNS,
    LINE_CHANGES_SCHEMA,
    LINE_COLUMNS,
    SOURCE_AMOUNT,
    Star,
)
from salesmart.sources.csv import read_file_lines, split_fields, split_files_into_lines
from salesmart.sources.releases import Draft, hash_bucket, open_release
from salesmart.sources.scratch import materialize
from salesmart.streaming.feeds import (
    inbox_file_id,
    deduplicated_inserts,
    deduplicate_changes,
    read_export_inbox,
    deduplicate_within_batches,
)
from salesmart.streaming.sink import start_release_sink

LANDED_LINES = "landed_lines"
MALFORMED_LINES = "malformed_lines"
FILE_LEDGER = "file_ledger"
ACCEPTED_CHANGES = "accepted_changes"
QUARANTINED_CHANGES = "quarantined_changes"
ENRICHED_LINES = "enriched_lines"
QUICK_CORRECTIONS = "quick_corrections"

ACCEPTED = "accepted"

# Matches amounts that fit the source decimal type without rounding.
_EXACT_AMOUNT_PATTERN = r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?"


def _with_file_markers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Split lines into fields and add one marker row per file with a null line number."""
    file_markers = files.select("file_id", "file_name")
    return split_fields(lines).unionByName(file_markers, allowMissingColumns=True)


def _append_landing_batch(draft: Draft, batch_df: DataFrame) -> None:
    is_malformed = isnotnull("malformed_line")
    is_valid = isnotnull("line_no") & ~is_malformed
    sales = col("sales")
    amount = when(
        is_full_match(sales, _EXACT_AMOUNT_PATTERN), sales.try_cast(SOURCE_AMOUNT)
    )
    ledger = batch_df.groupBy("file_id", "file_name").agg(
        count_if(is_valid).alias("good_lines"),
        count_if(is_malformed).alias("malformed_lines"),
        total(amount).alias("control_total"),
    )
    lineage_cols = ["file_id", "line_no"]
    draft.append(
        {
            LANDED_LINES: batch_df.filter(is_valid).select(
                *lineage_cols, *LINE_COLUMNS
            ),
            MALFORMED_LINES: batch_df.filter(is_malformed).select(
                *lineage_cols, "malformed_line"
            ),
            FILE_LEDGER: ledger,
        }
    )


def ingest_files(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream with one file per row, landing valid lines and quarantining malformed ones.

    Every file, even an empty one, is recorded in the ledger with a control total of sales.
    """
    return start_release_sink(
        _with_file_markers(split_files_into_lines(files), files),
        root,
        _append_landing_batch,
        every,
    )


def ingest_folder(
    spark: SparkSession, inbox: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Ingest files of any size from a directory, writing the same tables as ``ingest_files``."""

    def ingest_batch(draft: Draft, files: DataFrame) -> None:
        if paths := [file.path for file in files.collect()]:
            lines = read_file_lines(spark, paths, inbox_file_id())
            _append_landing_batch(draft, materialize(_with_file_markers(lines, files)))

    return start_release_sink(
        read_export_inbox(spark, inbox), root, ingest_batch, every
    )


def change_outcome(changes: DataFrame) -> Column:
    """Classify each change by the load's validation rules. Deletes have no payload, so all pass."""
    change_type = col("change_type")
    return (
        when(change_type == "delete", ACCEPTED)
        .when(~change_type.isin("insert", "update"), "unknown_type")
        .when(
            violates_any_rule(required_rules(changes, REQUIRED_LINE_COLUMNS)),
            "missing_value",
        )
        .when(violates_any_rule(measure_rules("measure", "sales")), "bad_measure")
        .otherwise(ACCEPTED)
    )


def gate_changes(
    changes: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate changes, append valid ones and quarantine the rest with their ``outcome``."""
    is_accepted = col("outcome") == ACCEPTED

    def route_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(
            {
                ACCEPTED_CHANGES: batch_df.filter(is_accepted).drop("outcome"),
                QUARANTINED_CHANGES: batch_df.filter(~is_accepted),
            }
        )

    deduplicated = deduplicate_changes(changes, *LINE_CHANGES_SCHEMA.names[1:])
    return start_release_sink(
        deduplicated.withColumn("outcome", change_outcome(changes)),
        root,
        route_batch,
        every,
    )


def enrich_lines(
    changes: DataFrame, root: str, star: Star, every: str | None = None
) -> StreamingQuery:
    """Enrich inserted lines with dimension attributes from ``star`` and flag unmatched rows."""

    def enrich_batch(draft: Draft, batch_df: DataFrame) -> None:
        dimension_cols = ["segment", "product_name", "category", "region_id"]
        is_unmatched = isnull("segment") | isnull("product_name") | isnull("region_id")
        enriched = (
            lookup_region_key(
                batch_df, build_key_lookup(star.regions, "region_id", ADDRESS_COLUMNS)
            )
            .join(star.customers, "customer_id", "left")
            .join(star.products, "product_id", "left")
            .select(
                "change_id", "row_id", *dimension_cols, is_unmatched.alias("unmatched")
            )
        )
        draft.append({ENRICHED_LINES: enriched})

    inserts = deduplicated_inserts(
        changes, "row_id", "customer_id", "product_id", *ADDRESS_COLUMNS
    )
    return start_release_sink(inserts, root, enrich_batch, every)


def quick_corrections(changes: DataFrame, within_days: int, salts: int) -> DataFrame:
    """Join each insert to the same line's updates and deletes in the next ``within_days`` days.

    Either side may arrive first. To mitigate skew, corrections are keyed by line, day and salt,
    which spreads a hot line's daily changes over ``salts`` tasks. A stream-stream join keeps every
    input row in state, so an insert is replicated only to the salted keys in its time range that
    have a correction.
    """
    sales = coalesce("sales", lit(0))
    change_type = col("change_type")
    day = to_date("changed_at")
    inserts = deduplicated_inserts(changes, "row_id", "changed_at", "sales").select(
        "row_id",
        day.alias("insert_day"),
        col("change_id").alias("insert_id"),
        col("changed_at").alias("inserted_at"),
        sales.alias("inserted_sales"),
    )
    raw_corrections = changes.filter(change_type.isin("update", "delete"))
    key_exprs = {"day": day, "salt": hash_bucket("change_id", salts).cast("int")}
    join_keys = ["row_id", *key_exprs]
    corrections = deduplicate_changes(
        raw_corrections, "row_id", change_type, "changed_at", "sales"
    ).withColumns(key_exprs)
    correction_keys = (
        deduplicate_within_batches(raw_corrections, "row_id", "changed_at")
        .withColumns(key_exprs)
        .select(*join_keys)
        .dropDuplicates()
        .withColumn(
            "insert_day", explode(sequence(date_sub("day", within_days), "day"))
        )
    )
    inserted_at = col("inserted_at")
    sales_change = when(change_type == "delete", 0).otherwise(sales) - col(
        "inserted_sales"
    )
    return (
        inserts.join(correction_keys, ["row_id", "insert_day"])
        .join(corrections, join_keys)
        .filter(
            col("changed_at").between(
                inserted_at, inserted_at + timedelta(days=within_days)
            )
        )
        .select(
            "insert_id",
            col("change_id").alias("correction_id"),
            "row_id",
            change_type,
            sales_change.cast(AMOUNT).alias("sales_change"),
        )
    )


def pair_quick_corrections(
    changes: DataFrame,
    root: str,
    within_days: int = 1,
    salts: int = 8,
    every: str | None = None,
) -> StreamingQuery:
    """Append each ``quick_corrections`` pair exactly once. The first run fixes the salt count."""
    salts = open_release(changes.sparkSession, root).layout.get("salts", salts)

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.layout["salts"] = salts
        draft.append({QUICK_CORRECTIONS: batch_df})

    return start_release_sink(
        quick_corrections(changes, within_days, salts), root, append_batch, every
    )
