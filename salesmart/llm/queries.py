"""Queries that run the operators with production parameters. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as
``<table>.parquet``. Queries that write files use a new scratch directory, then read the output back
and return its checksums.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from salesmart.llm.documents import select_texts
from salesmart.llm.embedding_dedup import find_similar_vectors
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_dedup import find_near_duplicates
from salesmart.llm.packing import pack_pieces, split_pieces
from salesmart.llm.quality import fit_quality
from salesmart.llm.token_files import read_token_documents, write_token_files
from salesmart.llm.toxicity import fit_from_labels
from salesmart.llm.warc import fetch_pages, write_archives
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_ID = 2
SCORE_THRESHOLD = 0.5


def load_expected_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL from ``sql/``. Not every query has one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of at most 1024 tokens."""
    pieces_df = split_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Arrow token files and read back each document's position, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, SEQUENCE_LENGTH, END_ID
    )
    return (
        read_token_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with up to 3 repeats."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), rotating_weights)
    return mix.documents.drop("text_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and its connected component."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC archives, then read each one back by URL."""
    pages_df = read_table(spark, data_dir, "pages")
    output_dir = scratch_folder(spark, "archives")
    write_archives(pages_df, output_dir)
    size_col = length("payload").cast("long").alias("payload_bytes")
    fetched_df = fetch_pages(pages_df, output_dir)
    return fetched_df.select(
        "page_id", size_col, "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    tagged_df = fit_from_labels(docs, labels.filter(~is_holdout)).tag(docs)
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return tagged_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = select_texts(docs).select(
        "doc_id", fit_quality(docs).score(spark).alias("score")
    )
    return scored_df.withColumn("kept", col("score") >= SCORE_THRESHOLD)
