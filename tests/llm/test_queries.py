"""Tests for the predefined queries and the pipeline on sample data and synthetic cases."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import queries
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_table
from tests.llm.support import (
    replace_random_words,
    unpack_token_ids,
    generate_text,
    token_ids,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.mark.parametrize("name", ["exact_duplicates", "similar_embeddings"])
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {view} AS FROM '{sample}/{view}.parquet'")
        expected = connection.execute(queries.load_expected_sql(name)).fetchall()
    assert_same_rows(getattr(queries, name)(spark, sample).collect(), expected)


def test_token_file_and_packed_piece_checksums_match_tokenizer_output(spark, sample):
    docs = read_table(spark, sample, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array(token_ids(row.text) + [2], "<u4") for row in docs
    }
    checksums = (
        queries.token_file_round_trip(spark, sample)
        .select("doc_id", "ids_crc32")
        .collect()
    )
    assert dict(checksums) == {
        doc_id: zlib.crc32(ids) for doc_id, ids in ids_by_doc.items()
    }

    pieces = queries.packed_pieces(spark, sample).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) * 1024 < 1.01 * total_tokens


def test_web_archive_round_trip_returns_every_page(spark, sample):
    expected_df = read_table(spark, sample, "pages").selectExpr(
        "page_id", "octet_length(html)"
    )
    actual_df = queries.web_archive_round_trip(spark, sample).select(
        "page_id", "payload_bytes"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_classifier_predictions_match_held_out_labels(spark):
    data_path = data_dir("sf0.1")
    labels_df = read_table(spark, data_path, "labels")
    quality_rows = (
        queries.quality_scores(spark, data_path).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept == row.quality for row in quality_rows]) > 0.995

    held_out_df = (
        queries.toxicity_scores(spark, data_path)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_each_stage_processes_previous_stage_output(spark, sample):
    texts = {n: generate_text(n, 150) for n in range(60)}
    # Derive low-quality texts, exact duplicates and near duplicates from the texts above.
    low_quality = {100 + n: texts[n].replace(" ", "### ") for n in range(10)} | {
        110: None,
        111: "",
    }
    exact_duplicates = {200: texts[0], 201: texts[1].replace(" ", "\n", 3)}
    near_duplicates = {
        300: replace_random_words(texts[2], 1, 0),
        301: replace_random_words(texts[2], 1, 1),
    }
    rows = [
        (n, text, None, f"s{n % 3}", 0)
        for n, text in (
            texts | low_quality | exact_duplicates | near_duplicates
        ).items()
    ]
    rows += [rows[5], (None, generate_text("no id", 150), "xx", None, None)]
    docs_df = input_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample))
        stage_outputs[name] = docs_df.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in result)
        for name, result in stage_outputs.items()
    }
    assert ids_by_stage["quality"] == Counter(
        [*texts, *exact_duplicates, *near_duplicates, 5, None]
    )
    assert ids_by_stage["exact_dedup"] == Counter([*texts, *near_duplicates, None])
    assert ids_by_stage["near_dedup"] == Counter([*texts, None])
    expected_counts = {"s0": 58 / 6, "s1": 58 / 3, "s2": 58 / 2, None: 3}
    assert Counter(row.source for row in stage_outputs["mixing"]) == pytest.approx(
        expected_counts, abs=1
    )
    packed = Counter(
        tuple(unpack_token_ids(row.ids, "<u2")) for row in stage_outputs["packing"]
    )
    assert packed == Counter(
        (*token_ids(row.text), 2) for row in stage_outputs["mixing"]
    )


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
