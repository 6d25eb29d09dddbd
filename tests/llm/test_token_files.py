"""Token files round-trip every token ID, whether read by document or by sequence."""

import pickle
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from salesmart.llm.token_files import (
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_text,
    token_ids,
)

LENGTH = 256
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((1000 - seed, generate_text(seed, 5 * seed)) for seed in range(80)),
    *((500, generate_text(seed, 2000) * 110) for seed in range(4)),
    (-7, "twice"),
    (-7, "twice"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def folder(spread_spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "with space")
    write_token_files(documents(spread_spark, ROWS), path, LENGTH, end_id=2)
    return path


@pytest.fixture(scope="module")
def read_back(spark, folder):
    return read_token_documents(spark, folder).toArrow().sort_by("start").to_pylist()


def test_documents_round_trip_in_order(read_back):
    assert Counter(
        (row["doc_id"], *unpack_token_ids(row["ids"])) for row in read_back
    ) == Counter((doc_id, *token_ids(text), 2) for doc_id, text in ROWS)
    doc_ids = [row["doc_id"] for row in read_back]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    starts = accumulate((row["n_tokens"] for row in read_back[:-1]), initial=0)
    assert [row["start"] for row in read_back] == list(starts)


def test_sequence_reads_are_complete_and_zero_copy(spark, folder, read_back):
    sequences = pickle.loads(pickle.dumps(TokenSequences(spark, folder)))
    stream = b"".join(
        ids[mask.to_pylist()].astype("<u4").tobytes() for ids, mask in sequences
    )
    assert stream == b"".join(row["ids"] for row in read_back)

    allocated_bytes = pa.total_allocated_bytes()
    ids, mask = sequences[len(sequences) // 2]
    assert pa.total_allocated_bytes() <= allocated_bytes and not ids.flags.owndata
    assert len(ids) == len(mask) == LENGTH


def test_shards_are_plain_arrow_streams(folder):
    shards = [
        pa.ipc.open_stream(file).read_all() for file in Path(folder).glob("shards/*")
    ]
    assert len(shards) > 1
    assert {shard["input_ids"].type for shard in shards} == {
        pa.list_(pa.uint16(), LENGTH)
    }
    assert all(shard["attention_mask"][-1].values[0].as_py() for shard in shards)


def test_ids_above_uint16_round_trip_and_orphan_files_are_ignored(spark, tmp_path):
    write_token_files(documents(spark, [(1, "one")]), str(tmp_path), 4, end_id=70_000)
    (tmp_path / "shards" / "left-by-a-lost-executor.arrows").write_bytes(b"half a file")
    [row] = read_token_documents(spark, str(tmp_path)).collect()
    assert unpack_token_ids(row.ids) == token_ids("one") + [70_000]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(2, "two")]), str(tmp_path), 4, end_id=2)


def test_empty_input_yields_no_sequences(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 4, end_id=2)
    assert read_token_documents(spark, str(tmp_path)).count() == 0
    assert len(TokenSequences(spark, str(tmp_path))) == 0
