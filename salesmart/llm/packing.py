"""Best-fit packing of tokenised documents by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned from a histogram of lengths. The
histogram has at most ``capacity`` entries regardless of corpus size, so one plan covers the whole
corpus. Spark then numbers the pieces and joins them to the plan to get their sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    reduce,
    sort_array,
    struct,
    xxhash64,
)

from salesmart.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    offsets_to_row_indices,
)
from salesmart.llm.documents import select_texts
from salesmart.llm.tasks import Batches, Columns, limit_batch_bytes, map_batches
from salesmart.llm.tokens import BATCH_BYTES, broadcast_vocabulary, encoder_for
from salesmart.operators.ordering import add_surrogate_keys
from salesmart.sources.scratch import materialize

# A bin's piece counts by length, and the number of bins that use this pattern.
BinPattern = tuple[Counter[int], int]

_PLANS_PER_RULE = 4
_SLOT_SCHEMA = "length long, first long, last long, uses long, first_sequence long, first_offset long"


def split_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise rows of ``doc_id`` and ``text``, splitting only those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned integers of ``id_bytes`` bytes each). Only a document's first piece can
    be shorter than ``capacity``. A null or empty text yields one piece containing only ``end_id``.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
            encoder = encoder_for(vocabulary.value)
            if max(encoder.size - 1, end_id) >= 256**id_bytes:
                raise ValueError(f"the ids do not fit into {id_bytes} bytes")
            ids, offsets = encoder.encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_offsets = counts_to_offsets(-(-doc_lengths // capacity))
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            start = np.maximum(end - capacity, 0)
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": start,
                "length": end - start,
                "ids": to_binary_column(
                    ids.astype(f"<u{id_bytes}"), counts_to_offsets(end - start)
                ),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs), encode_and_split, schema)


def find_min_slack_bin(
    available: Mapping[int, int],
    capacity: int,
    reserve_short: bool,
    first_length: int | None = None,
) -> Counter[int]:
    """Fill a bin with minimum slack, starting with a ``first_length`` piece (default: longest).

    Bit ``s`` of ``subset_sums`` is set if a subset of the pieces tried so far sums to ``s``. Ties
    go to the combination with the longest pieces. With ``reserve_short``, they go to the one whose
    shortest piece is longest, which saves short pieces for later bins.
    """
    first_length = first_length or max(available)
    free_space = capacity - first_length
    subset_sums, history = 1, []
    for length in sorted(available, reverse=reserve_short):
        for _ in range(
            min(available[length] - (length == first_length), free_space // length)
        ):
            history.append((length, subset_sums))
            subset_sums |= (subset_sums << length) & ((2 << free_space) - 1)

    pattern = Counter([first_length])
    remaining = subset_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        is_required = not (previous_sums >> remaining) & 1
        is_feasible = (previous_sums << length >> remaining) & 1
        if is_required or (is_feasible and not reserve_short):
            pattern[length] += 1
            remaining -= length
    return pattern


def _fill_bins(
    histogram: Mapping[int, int],
    capacity: int,
    reserve_short: bool,
    priority: Mapping[int, float],
) -> Iterator[BinPattern]:
    available = Counter(histogram)
    while available:
        first_length = max(available, key=lambda length: (priority[length], length))
        pattern = find_min_slack_bin(available, capacity, reserve_short, first_length)
        num_bins = min(available[length] // count for length, count in pattern.items())
        available -= {length: count * num_bins for length, count in pattern.items()}
        yield pattern, num_bins


def _generate_candidate_plans(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[list[BinPattern]]:
    """Yield candidate packing plans for both tie-breaking rules.

    The first plan for each rule starts every bin with the longest piece. This leaves hard-to-pack
    pieces for the last bins, when complementary lengths have run out. Each length's priority is
    therefore increased by the average slack of its bins, so it is packed earlier in the next plan.
    """
    for reserve_short in (False, True):
        priority = {length: float(length) for length in histogram}
        for _ in range(_PLANS_PER_RULE):
            plan = list(_fill_bins(histogram, capacity, reserve_short, priority))
            yield plan
            for pattern, num_bins in plan:
                slack = capacity - sum(pattern.elements())
                for length, count in pattern.items():
                    priority[length] += slack * count * num_bins / histogram[length]


def _count_bins(plan: list[BinPattern]) -> int:
    return sum(num_bins for _, num_bins in plan)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return the candidate plan with the fewest bins, stopping early at the lower bound."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    total_tokens = sum(length * count for length, count in histogram.items())
    plans = []
    for plan in _generate_candidate_plans(histogram, capacity):
        if _count_bins(plan) * capacity - total_tokens < capacity:
            return plan
        plans.append(plan)
    return min(plans, key=_count_bins)


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the plan as ranges of piece indices, numbered from 0 by ascending length."""
    plan = plan_bins(histogram, capacity)
    lengths = sorted(histogram)
    next_idx = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_idx = next_idx[length]
            next_idx[length] += count * num_bins
            yield length, first_idx, next_idx[length] - 1, count, sequence_id, offset
            offset += length * count
        sequence_id += num_bins


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Set ``sequence_id`` (from 0) and ``offset`` on rows with ``doc_id``, ``piece``, ``length``.

    Other columns are passed through and shuffled once. Duplicate pieces are packed separately, and
    pieces of equal length are assigned in order of a hash of ``doc_id`` and ``piece``.
    """
    keyed_df = materialize(
        pieces_df.select(
            monotonically_increasing_id().alias("key"), struct("*").alias("row")
        )
    )
    lengths_df = keyed_df.select(
        "key", "row.length", xxhash64("row.doc_id", "row.piece").alias("lot")
    )
    histogram = dict(lengths_df.groupBy("length").count().take(capacity + 1))
    slots_df = pieces_df.sparkSession.createDataFrame(
        list(_plan_slots(histogram, capacity)), _SLOT_SCHEMA
    )
    assignments_df = (
        add_surrogate_keys(lengths_df, "number", ["length", "lot", "key"], after=-1)
        .join(broadcast(slots_df), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "key",
            "first_sequence + (number - first) DIV uses AS sequence_id",
            "first_offset + (number - first) % uses * length AS offset",
        )
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    return (
        keyed_df.join(assignments_df, "key")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            reduce("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        )
    )
