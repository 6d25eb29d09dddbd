"""Mix data sources to target weights using Sainte-Lague apportionment.

Each source is treated as a circular sequence of words, with its documents in a seeded random order.
The mix consists of fixed-size blocks of words, each assigned to the source with the highest
quotient ``target / (2 * blocks + 1)``. Allocations never decrease as blocks are added, so every
shard of consecutive blocks has integer quotas, and every prefix of the shards is proportional too.
The seed selects each source's starting block, and its quotas are filled from there, wrapping around
at the end. No word is repeated until all words of its source have been sampled.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    reduce,
    regexp_count,
    struct,
    xxhash64,
)

from salesmart.llm.documents import WHITESPACE_CHARS, text_key, select_texts
from salesmart.llm.tasks import Batches, map_rows
from salesmart.operators.joins import join_null_safe
from salesmart.operators.ordering import OrderedGroups
from salesmart.sources.scratch import free_materialized, materialize

# Sources are weighted on the driver and the plan is broadcast, so their number is capped.
MAX_SOURCES = 100_000
# Shrink the block size until the smallest target spans this many blocks, for about 1% accuracy.
_MIN_BLOCKS = 100


@dataclass(frozen=True)
class MixResult:
    """The sampling plan for a mix, by document and by shard.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` (sampled words, including repeats), ``source``, ``text_key`` and ``copies`` (``taken``
    rounded to whole documents). ``quotas`` has the number of ``blocks`` per ``shard`` and
    ``source``. ``spans`` lists the word ranges that fill those quotas: each row assigns ``words``
    words of ``doc_id``, starting at ``first_word``, to a ``shard``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction | int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights)
    active_sources = [i for i, weight in enumerate(exact_weights) if weight]
    for i in sorted(active_sources, key=lambda i: caps[i] / exact_weights[i]):
        targets[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def apportion_sainte_lague(
    votes: Sequence[int], caps: Sequence[int], seats: int
) -> list[int]:
    """Assign each seat by highest quotient ``votes / (2 * allocated + 1)``, subject to ``caps``.

    Ties go to the party with the lower index. Most seats are assigned in bulk using an upper bound
    on the divisor, which leaves about one iteration per party.
    """
    total = sum(votes) or 1
    bulk_seats = max(seats - len(votes), 0)
    allocated = [
        min(cap, (2 * vote * bulk_seats + total) // (2 * total))
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return Fraction(-votes[party], 2 * allocated[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, vote in enumerate(votes) if vote)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < caps[party]:
            allocated[party], remaining_seats = (
                allocated[party] + 1,
                remaining_seats - 1,
            )
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def _compute_shard_quotas(
    spark: SparkSession,
    targets: Sequence[int],
    caps: Sequence[int],
    num_blocks: int,
    blocks_per_shard: int,
) -> DataFrame:
    """Compute each shard's quotas independently, as the difference of two apportionments."""

    def apportion_shards(batches: Batches) -> Iterator[dict]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts = apportion_sainte_lague(targets, caps, shard * blocks_per_shard)
            ends = apportion_sainte_lague(
                targets, caps, min((shard + 1) * blocks_per_shard, num_blocks)
            )
            yield from (
                {
                    "shard": shard,
                    "party": source_idx,
                    "first_block": start,
                    "blocks": end - start,
                }
                for source_idx, (start, end) in enumerate(zip(starts, ends))
                if end > start
            )

    shards_df = spark.range(-(-num_blocks // blocks_per_shard))
    return map_rows(
        shards_df,
        apportion_shards,
        "shard long, party int, first_block long, blocks long",
    )


def _select_epoch_ranges(
    ordered_df: DataFrame, block_words: int, max_repeats: int, seed: int
) -> DataFrame:
    """Add ``laps``: a document's range within its source's sampled words, for each epoch."""
    first_block = pmod(
        xxhash64("source", lit(seed)),
        expr(f"greatest(source_size DIV {block_words}, 1)"),
    )
    start = col("words") - col("size") - first_block * block_words
    selected_words = coalesce("quota", lit(0)) * block_words
    doc_offsets = [
        start + epoch * col("source_size") for epoch in range(max_repeats + 1)
    ]
    epoch_ranges = [
        struct(
            offset.alias("origin"),
            greatest(offset, lit(0)).alias("low"),
            least(offset + col("size"), selected_words).alias("high"),
        )
        for offset in doc_offsets
    ]
    return ordered_df.withColumn(
        "laps", F.filter(array(*epoch_ranges), lambda x: x.low < x.high)
    )


def _split_at_shard_boundaries(
    selected_df: DataFrame, quotas_df: DataFrame, block_words: int
) -> DataFrame:
    """Split epoch ranges by shard, using a range join binned by the source's words per shard."""
    ranges_df = selected_df.select(
        "doc_id", "source", "party", "bin_words", inline("laps")
    ).selectExpr(
        "* EXCEPT (bin_words)",
        "explode(sequence(low DIV bin_words, (high - 1) DIV bin_words)) AS bin",
    )
    shards_df = quotas_df.selectExpr(
        "shard",
        "party",
        "bin_words",
        f"first_block * {block_words} AS begins",
        f"(first_block + blocks) * {block_words} AS ends",
    ).selectExpr(
        "*", "explode(sequence(begins DIV bin_words, (ends - 1) DIV bin_words)) AS bin"
    )
    return (
        ranges_df.join(shards_df, ["party", "bin"])
        .selectExpr("*", "greatest(low, begins) AS overlap")
        .filter("overlap < least(high, ends) AND overlap DIV bin_words = bin")
        .selectExpr(
            "shard",
            "source",
            "doc_id",
            "overlap - origin AS first_word",
            "least(high, ends) - overlap AS words",
        )
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Sequence[float]],
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_words: int = 1 << 24,
    seed: int = 0,
) -> MixResult:
    """Sample a mix from ``doc_id``, ``text`` and ``source``, sized to ``share`` of all words.

    ``weight_fn`` receives the sources in code point order, nulls last, and returns their weights.
    Targets are capped at ``max_repeats`` times a source's size. Words are delimited by ASCII
    whitespace, so null and blank texts have size 0 and are never sampled. Duplicate rows count as
    separate documents. The result depends on the rows and the seed, not on partitioning.
    """
    spark = docs.sparkSession
    size_col = (
        regexp_count("text", lit(f"[^{WHITESPACE_CHARS}]+")).cast("long").alias("size")
    )
    source_col = col("source").cast("string")
    sized_df = materialize(
        select_texts(docs, "source").select("doc_id", source_col, text_key(), size_col)
    )
    source_totals = (
        sized_df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"group the documents into at most {MAX_SOURCES} sources")
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sources = [row.source for row in source_totals]
    sizes = [row.size for row in source_totals]

    weights = weight_fn(sources)
    caps = [max_repeats * size for size in sizes]
    if len(weights) != len(sources) or min(weights, default=0) < 0:
        raise ValueError("every source needs a weight of 0 or more")
    exact_targets = allocate_capped_targets(weights, caps, Fraction(share) * sum(sizes))
    targets = [round(target) for target in exact_targets]
    block_words = max(
        1, min([block_words, *(target // _MIN_BLOCKS for target in targets if target)])
    )
    block_caps = [cap // block_words for cap in caps]
    blocks_per_shard = max(1, shard_words // block_words)
    num_blocks = sum(
        min(cap, round(target / block_words))
        for target, cap in zip(targets, block_caps)
    )
    quotas_df = materialize(
        _compute_shard_quotas(spark, targets, block_caps, num_blocks, blocks_per_shard)
    )

    bin_words = [
        max(block_words, target * blocks_per_shard // max(num_blocks, 1))
        for target in targets
    ]
    plan_df = spark.createDataFrame(
        list(
            zip(
                range(len(sources)),
                sources,
                sizes,
                map(float, exact_targets),
                bin_words,
            )
        ),
        "party int, source string, source_size long, target double, bin_words long",
    ).hint("broadcast")
    source_quotas_df = quotas_df.groupBy("party").agg(F.sum("blocks").alias("quota"))
    sort_keys = [xxhash64("doc_id", "text_key", lit(seed)), "doc_id", "text_key"]
    cumulative_df = (
        OrderedGroups.of(sized_df, ["source"], sort_keys)
        .running_sums(words=col("size"))
        .rows
    )
    free_materialized(sized_df)
    planned_df = join_null_safe(cumulative_df, plan_df, ["source"], "inner")
    ordered_df = planned_df.join(broadcast(source_quotas_df), "party", "left")
    selected_df = _select_epoch_ranges(ordered_df, block_words, max_repeats, seed)

    sampled_words = reduce(
        "laps", lit(0).cast("long"), lambda acc, x: acc + x.high - x.low
    )
    documents_df = selected_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "text_key",
    ).withColumn("copies", expr("(2 * taken + size) DIV greatest(2 * size, 1)"))
    quotas_df = quotas_df.join(plan_df, "party")
    spans_df = _split_at_shard_boundaries(
        selected_df, quotas_df.drop("source"), block_words
    )
    return MixResult(
        documents_df,
        quotas_df.select("shard", "source", "blocks"),
        spans_df,
        block_words,
    )
