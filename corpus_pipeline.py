"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.llm.documents import replicate_documents
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_dedup import find_near_duplicates
from salesmart.llm.packing import pack_pieces, split_pieces
from salesmart.llm.quality import fit_quality
from salesmart.llm.queries import (
    END_ID,
    SCORE_THRESHOLD,
    SEQUENCE_LENGTH,
    rotating_weights,
)
from salesmart.session import build_session
from salesmart.sources.scratch import free_materialized, materialize_with_cleanup
from salesmart.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null and empty texts are dropped."""
    return docs.filter(fit_quality(docs).score(spark) >= SCORE_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return replicate_documents(docs, find_exact_duplicates(docs), col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return replicate_documents(docs, find_near_duplicates(docs), col("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match the target source weights."""
    return replicate_documents(
        docs, mix_sources(docs, rotating_weights).documents, col("copies")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy: 16-bit token ``ids``, sequence and offset."""
    return pack_pieces(
        split_pieces(docs, SEQUENCE_LENGTH, END_ID, id_bytes=2), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        free_materialized(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, de-duplicate, mix and pack a corpus.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
