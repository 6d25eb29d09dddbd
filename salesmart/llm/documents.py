"""Shared helpers for selecting document columns and applying per-document decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from salesmart.operators.ordering import first_per_key
from salesmart.sources.tables import ensure_parallelism

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``, partitioned for all cores."""
    text = coalesce(col("text").cast("string"), lit(""))
    return ensure_parallelism(
        docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
    )


def text_key() -> Column:
    """Return a 64-bit hash of ``text`` to distinguish rows that share a ``doc_id``."""
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_key")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each document ``copies`` times, evaluated on its matching row in ``decisions``.

    The join key is ``doc_id`` and ``text_key``, and is null-safe. Rows with the same key are
    deduplicated: their copy counts are summed and the first row, ordered by the remaining columns,
    is kept. The texts are shuffled once.
    """

    def build_join_key(fingerprint: Column) -> Column:
        return concat_ws(":", "doc_id", fingerprint).alias("key")

    copy_counts = (
        decisions.groupBy(build_join_key(col("text_key")))
        .agg(F.sum(copies.cast("long")).alias("copies"))
        .filter(col("copies") > 0)
    )
    keyed_docs = docs.select(build_join_key(text_key()), struct("*").alias("row"))
    deduplicated_docs = first_per_key(
        keyed_docs, ["key"], to_json(col("row").dropFields("text"))
    )
    return (
        deduplicated_docs.join(copy_counts, "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
