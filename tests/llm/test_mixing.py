"""Apportionment follows the Sainte-Lague method, and mixing fills its word quotas exactly."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    apportion_sainte_lague,
)
from salesmart.llm.queries import rotating_weights
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import table

SOURCES = ["hot"] * 12 + ["Z", "a", "a", "é", "😀", "￮", None]
ROWS = [
    (n, generate_text(n, n % 90 + 1), SOURCES[n % len(SOURCES)]) for n in range(600)
]
ROWS += [(700 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (800, generate_text("long", 20_000), "hot"),
    (801, None, "wordless"),
    (None, "no id", "Z"),
]


def run_mix_sources(spark, rows, partitions=3, **options):
    docs_df = table(spark, "doc_id long, text string, source string", rows).repartition(
        partitions
    )
    return mix_sources(with_clashing_columns(docs_df), rotating_weights, **options)


@pytest.fixture(scope="module")
def mix(spread_spark):
    return run_mix_sources(spread_spark, ROWS, shard_words=2000)


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 40)), max_size=6),
    st.integers(0, 99),
)
def test_apportionment_matches_sequential_seat_allocation(parties, seats):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = Counter()
    for _ in range(seats):
        if eligible := [
            n for n, vote in enumerate(votes) if vote and allocated[n] < caps[n]
        ]:
            allocated[
                max(eligible, key=lambda n: Fraction(votes[n], 2 * allocated[n] + 1))
            ] += 1
    assert apportion_sainte_lague(votes, caps, seats) == [
        allocated[n] for n in range(len(parties))
    ]


def test_excess_is_redistributed_until_targets_are_within_caps():
    assert allocate_capped_targets([1, 2, 3, 0], [1000, 45, 10, 99], 120) == [
        65,
        45,
        10,
        0,
    ]


def test_each_source_is_within_two_blocks_of_its_target(mix):
    word_counts = Counter()
    for _, text, source in ROWS:
        word_counts[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    source_names = ["Z", "a", "hot", "wordless", "é", "￮", "😀", None]
    caps = [3 * word_counts[name] for name in source_names]
    targets = allocate_capped_targets(
        [1, 2, 3, 1, 2, 3, 1, 2], caps, word_counts.total()
    )

    rows = mix.documents.collect()
    assert len(rows) == len(ROWS) and all(row.taken <= 3 * row.size for row in rows)
    for name, target in zip(source_names, targets):
        source_rows = [row for row in rows if row.source == name]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (word_counts[name], float(target))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= 2 * mix.block_words
        )
        sampling_rates = [row.taken / row.size for row in source_rows if row.size]
        assert max(sampling_rates, default=0) - min(sampling_rates, default=0) <= 1
        assert sum(not rate.is_integer() for rate in sampling_rates) <= 2


def test_spans_fill_quotas_and_sum_to_sampled_word_counts(mix):
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas.collect()}
    filled_blocks = Counter()
    words_by_doc = Counter()
    words_by_shard = Counter()
    docs_by_id = {row.doc_id: row for row in mix.documents.collect()}
    for span in mix.spans.collect():
        assert 0 <= span.first_word <= docs_by_id[span.doc_id].size - span.words
        filled_blocks[span.shard, span.source] += Fraction(span.words, mix.block_words)
        words_by_doc[span.doc_id] += span.words
        words_by_shard[span.shard] += span.words
    assert filled_blocks == quotas
    assert words_by_doc == Counter(
        {doc_id: row.taken for doc_id, row in docs_by_id.items()}
    )
    assert (
        len(words_by_shard) > 20
        and len({words_by_shard[shard] for shard in range(len(words_by_shard) - 1)})
        == 1
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix):
    def get_sampled_word_counts(result):
        return dict(result.documents.select("doc_id", "taken").collect())

    assert get_sampled_word_counts(
        run_mix_sources(spark, ROWS[::-1], partitions=5)
    ) == get_sampled_word_counts(mix)
    assert get_sampled_word_counts(
        run_mix_sources(spark, ROWS, seed=1)
    ) != get_sampled_word_counts(mix)


def test_duplicate_rows_are_separate_documents(spark):
    mix = run_mix_sources(spark, [(1, "two words", "a")] * 3, share=2)
    assert [(row.taken, row.copies) for row in mix.documents.collect()] == [(4, 2)] * 3


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_empty_sample(spark, rows):
    mix = run_mix_sources(spark, rows)
    assert [row.taken for row in mix.documents.collect()] == [0] * len(rows)
    assert mix.spans.count() == 0
