"""Minimum bin slack packing maximizes each bin's fill and places every token exactly once."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.packing import (
    assemble_sequences,
    find_min_slack_bin,
    pack_pieces,
    plan_bins,
    split_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_text,
    token_ids,
    with_clashing_columns,
)

CAPACITY = 32
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + seed, generate_text(seed, seed % 25 + 1)) for seed in range(150)),
    (300, generate_text("long", 30_000)),
    (301, " a" * (2 * CAPACITY - 1)),
    (302, "twice"),
    (302, "twice"),
    (None, "no id"),
]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.booleans())
def test_bin_has_minimum_slack_given_longest_piece(lengths, reserve_short):
    longest, *others = sorted(lengths, reverse=True)
    fills = {
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    }
    selected = find_min_slack_bin(Counter(lengths), 20, reserve_short)
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(fill for fill in fills if fill <= 20)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.booleans())
def test_bin_has_minimum_slack_given_any_first_piece(lengths, reserve_short):
    first, *others = lengths
    fills = {
        first + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    }
    selected = find_min_slack_bin(Counter(lengths), 20, reserve_short, first)
    assert first in selected and selected <= Counter(lengths)
    assert sum(selected.elements()) == max(fill for fill in fills if fill <= 20)


def test_plan_for_hard_to_pack_lengths_is_efficient_and_order_independent():
    rng = random.Random(0)
    lengths = [rng.randint(250, 500) for _ in range(1000)]
    plan = plan_bins(Counter(lengths), 1024)
    assert sum(num_bins for _, num_bins in plan) * 1024 < 1.05 * sum(lengths)
    assert plan == plan_bins(Counter(sorted(lengths)), 1024)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**10) * (1100 - length) for length in range(1, 1025)
    }
    plan = list(plan_bins(histogram, 1024))
    packed_counts = Counter()
    for combination, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in combination.items()}
        )
    assert packed_counts == histogram and len(plan) < 3000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(num_bins for _, num_bins in plan) * 1024 < 1.001 * total_tokens


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        list(plan_bins({length: 1}, 10))


@pytest.fixture(scope="module")
def packed(spread_spark):
    pieces_df = split_pieces(documents(spread_spark, ROWS), CAPACITY, end_id=2)
    return pack_pieces(with_clashing_columns(pieces_df), CAPACITY)


def test_only_the_first_piece_of_a_document_is_short(packed):
    expected = Counter()
    for doc_id, text in ROWS:
        ids = token_ids(text) + [2]
        boundaries = [0, *reversed(range(len(ids), 0, -CAPACITY))]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected.update(
            (doc_id, n, start, *ids[start:end]) for n, (start, end) in spans
        )
    actual = (
        (row.doc_id, row.piece, row.start, *unpack_token_ids(row.ids))
        for row in packed.collect()
    )
    assert Counter(actual) == expected


def test_sequences_are_contiguous_and_assembled_in_order(packed):
    pieces = packed.orderBy("sequence_id", "offset").collect()
    sequences = assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence, (_, sequence_pieces) in zip(
        sequences, groupby(pieces, lambda row: row.sequence_id)
    ):
        sequence_pieces = list(sequence_pieces)
        *offsets, end = accumulate(sequence.lengths, initial=0)
        assert [row.offset for row in sequence_pieces] == offsets and end <= CAPACITY
        assert sequence.ids == b"".join(row.ids for row in sequence_pieces)
    assert len(sequences) <= sum(row.length for row in pieces) / CAPACITY + 6


def test_empty_input_yields_no_pieces(spark):
    assert pack_pieces(split_pieces(documents(spark, []), 8, end_id=2), 8).count() == 0
