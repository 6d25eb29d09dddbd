"""A quality classifier trained without labels, using weak supervision (Ratner et al., 2016).

Overlapping labelling functions vote on each document or abstain. Spark counts each vote pattern
across the corpus. From those counts, expectation-maximisation estimates each function's accuracy,
which maps any pattern to a probability of good quality. These posterior labels train a linear model
over hashed features, which generalises to texts that no labelling function covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor

from salesmart.llm.arrays import to_binary_column, sigmoid, unpack_column
from salesmart.llm.documents import select_texts
from salesmart.llm.fitting import (
    AdaGrad,
    make_batch_slices,
    sample_ids,
    iterate_epochs,
    sample_texts,
)
from salesmart.llm.tasks import (
    Batches,
    Columns,
    limit_batch_bytes,
    map_batches,
    map_groups,
    prepare_session,
)
from salesmart.llm.words import CharClass, Words, hash_features

GOOD, BAD = 1, -1
# Each labeller votes or abstains, so at most 2 ** MAX_LABELLERS patterns are collected.
MAX_LABELLERS = 20

_FEATURE_BITS = 18
_TEXTS_PER_BATCH = 128
_TEXTS_PER_SHARD = 2000
_PHRASE_WORDS = 4
# Prior on each labeller's accuracy, as pseudo-counts of correct and total votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 9, 10


class TextProfile:
    """Statistics for a batch of texts, as arrays with one entry per text."""

    def __init__(self, texts: Sequence[str | None]):
        self.words = words = Words(texts)
        self.word_count = np.diff(words.bounds)
        self.word_lengths = words.ends - words.starts
        next_starts = np.append(words.starts, len(words.kinds))[1:]
        self.gaps = (
            np.minimum(next_starts, words.text_starts[words.text_numbers + 1])
            - words.ends
        )

    def characters(self, *char_classes: CharClass) -> np.ndarray:
        return self._kind_counts[list(char_classes)].sum(axis=0)

    def per_word(self, counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(self.word_count, 1)

    def word_share(self, mask: np.ndarray) -> np.ndarray:
        return self.per_word(self.words.sum_by_text(mask))

    @cached_property
    def _kind_counts(self) -> np.ndarray:
        positions = (
            np.flatnonzero(self.words.kinds == kind.value) for kind in CharClass
        )
        return np.diff(
            [np.searchsorted(indices, self.words.text_starts) for indices in positions]
        )

    @cached_property
    def stutters(self) -> np.ndarray:
        """Per-word mask of words that repeat the previous word."""
        return self.words.hashes == self.words.earlier(self.words.hashes)

    @cached_property
    def echoes(self) -> np.ndarray:
        """Per-word mask of words that end an n-gram seen earlier in the same text."""
        ngrams = self.words.phrases(_PHRASE_WORDS) + self.words.text_numbers.astype(
            np.uint64
        )
        ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
        return ngram_ids <= np.maximum.accumulate(np.append(-1, ngram_ids))[:-1]

    @cached_property
    def letter_share(self) -> np.ndarray:
        non_space_chars = np.diff(self.words.text_starts) - self.characters(
            CharClass.SPACE
        )
        return self.characters(CharClass.LETTER, CharClass.CAPITAL) / np.maximum(
            non_space_chars, 1
        )

    @cached_property
    def capital_share(self) -> np.ndarray:
        letters = self.characters(CharClass.LETTER, CharClass.CAPITAL)
        return self.characters(CharClass.CAPITAL) / np.maximum(letters, 1)

    @cached_property
    def symbol_rate(self) -> np.ndarray:
        return self.per_word(self.characters(CharClass.SYMBOL))

    @cached_property
    def sentence_rate(self) -> np.ndarray:
        return self.per_word(self.characters(CharClass.SENTENCE_END))

    @cached_property
    def clutter(self) -> np.ndarray:
        """Fraction of words followed by more than two separators, such as a comma and a space."""
        return self.word_share(self.gaps > 2)

    @cached_property
    def short_share(self) -> np.ndarray:
        return self.word_share(self.word_lengths <= 3)

    @cached_property
    def stutter_share(self) -> np.ndarray:
        return self.word_share(self.stutters)

    @cached_property
    def echo_share(self) -> np.ndarray:
        return self.word_share(self.echoes)


Labeller = tuple[int, Callable[[TextProfile], np.ndarray]]

# Labelling functions as (vote, predicate) pairs. None relies on language-specific word lists.
LABELLERS: Mapping[str, Labeller] = {
    "no_words": (BAD, lambda text: text.word_count == 0),
    "many_symbols": (BAD, lambda text: text.symbol_rate > 0.3),
    "few_letters": (
        BAD,
        lambda text: (text.letter_share < 0.7) & (text.word_count >= 30),
    ),
    "cluttered": (BAD, lambda text: text.clutter > 0.3),
    "shouting": (BAD, lambda text: (text.capital_share > 0.5) & (text.word_count >= 5)),
    "stuttering": (
        BAD,
        lambda text: (text.stutter_share > 0.3) & (text.word_count >= 8),
    ),
    "repetitive": (BAD, lambda text: text.echo_share > 0.6),
    "no_short_words": (
        BAD,
        lambda text: (text.short_share < 0.1) & (text.word_count >= 30),
    ),
    "no_sentences": (
        BAD,
        lambda text: (text.sentence_rate < 0.01) & (text.word_count >= 50),
    ),
    "tidy": (
        GOOD,
        lambda text: (text.clutter < 0.1)
        & (text.letter_share > 0.6)
        & (text.stutter_share < 0.15)
        & (text.echo_share < 0.6),
    ),
    "sentences": (
        GOOD,
        lambda text: (abs(text.sentence_rate - 0.2) < 0.18)
        & (text.symbol_rate < 0.1)
        & (text.stutter_share < 0.15)
        & (text.echo_share < 0.5),
    ),
    "function_words": (
        GOOD,
        lambda text: (abs(text.short_share - 0.4) < 0.2)
        & (text.letter_share > 0.85)
        & (text.stutter_share + text.echo_share < 0.25),
    ),
}


def _apply_labellers(
    profile: TextProfile, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    """Return the vote matrix: one row per text and one column per labeller, with 0 for abstain."""
    return np.column_stack(
        [vote * predicate(profile) for vote, predicate in labellers.values()]
    )


def posterior_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(good | votes), assuming independent labeller errors; 0.5 if all abstain."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, by expectation-maximisation.

    The class prior is fixed at 0.5. A learned prior would override the low-coverage labellers that
    detect rare defects.
    """
    accuracies = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(500):
        good_counts = counts * posterior_labels(patterns, accuracies)
        num_correct = good_counts @ (patterns == GOOD) + (counts - good_counts) @ (
            patterns == BAD
        )
        previous_accuracies = accuracies
        accuracies = (num_correct + _PRIOR_RIGHT) / (
            counts @ np.abs(patterns) + _PRIOR_VOTES
        )
        if np.abs(accuracies - previous_accuracies).max() < 1e-9:
            break
    return accuracies


def _extract_features(
    profile: TextProfile,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in sparse COO format: row indices, feature ids and values.

    Each value is the square root of the feature's frequency per word. A word has four features:
    its hash, its shape, its trailing characters and its repetition flags.
    """
    words = profile.words
    first_class = words.kinds[words.starts]
    last_class = words.kinds[words.ends - 1]
    feature_groups = [
        words.hashes,
        np.minimum(profile.word_lengths, 12) << 6 | first_class << 3 | last_class,
        words.hash_between(words.ends, words.ends + np.minimum(profile.gaps, 5)),
        profile.stutters + 2 * profile.echoes + 4 * (profile.gaps > 2),
    ]
    flat_idx = (
        hash_features(feature_groups, _FEATURE_BITS)
        | words.text_numbers << _FEATURE_BITS
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, feature_ids = np.divmod(flat_idx, 1 << _FEATURE_BITS)
    return rows, feature_ids, np.sqrt(counts / profile.word_count[rows])


@dataclass(frozen=True)
class QualityModel:
    """The classifier's ``weights`` and ``bias``, and the labellers' estimated ``accuracies``."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return each text's probability of good quality. Texts without words score 0."""
        profile = TextProfile(texts)
        rows, feature_ids, values = _extract_features(profile)
        log_odds = (
            np.bincount(rows, self.weights[feature_ids] * values, len(texts))
            + self.bias
        )
        return sigmoid(log_odds) * (profile.word_count > 0)

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return ``scores`` as a column expression for selecting or filtering without a shuffle."""
        prepare_session(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = limit_batch_bytes(
                iter([pa.record_batch({"text": texts})]), "text"
            )
            scores = [
                broadcast_model.value.scores(batch["text"].to_pylist())
                for batch in batches
            ]
            return pa.array(np.concatenate(scores))

        return quality(col(text_col).cast("string"))


def _count_vote_patterns(
    texts: DataFrame, labellers: Mapping[str, Labeller]
) -> tuple[np.ndarray, ...]:
    def count_patterns(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches, "text"):
            votes = _apply_labellers(
                TextProfile(batch["text"].to_pylist()), labellers
            ).astype(np.int8)
            patterns, counts = np.unique(votes, axis=0, return_counts=True)
            yield {"votes": to_binary_column(patterns), "texts": counts}

    counts_df = map_batches(
        texts.select("text"), count_patterns, "votes binary, texts long"
    )
    totals = (
        counts_df.groupBy("votes")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("votes")
    )
    patterns = unpack_column(totals["votes"].combine_chunks())[0].view(np.int8)
    return patterns.reshape(-1, len(labellers)), totals["texts"].to_numpy()


def _fit_scorer(
    shard: pa.RecordBatch,
    labellers: Mapping[str, Labeller],
    accuracies: np.ndarray,
    bias: float,
) -> Columns:
    """Fit logistic regression to posterior labels. Texts without votes contribute no gradient."""
    texts = shard.sort_by("lot")["text"].to_pylist()
    batches = []
    for batch_slice in make_batch_slices(len(texts), _TEXTS_PER_BATCH):
        profile = TextProfile(texts[batch_slice])
        votes, (rows, cols, values) = _apply_labellers(
            profile, labellers
        ), _extract_features(profile)
        feature_ids, cols = np.unique(cols, return_inverse=True)
        values = (values * votes.any(axis=1)[rows]).astype(np.float32)
        labels = posterior_labels(votes, accuracies)
        batches.append(
            (feature_ids, rows.astype(np.int32), cols.astype(np.int32), values, labels)
        )

    optimizer = AdaGrad(1 << _FEATURE_BITS, rate=1.0, damping=1)
    for feature_ids, rows, cols, values, labels in iterate_epochs(
        batches, epochs=8, least_steps=300
    ):
        log_odds = (
            np.bincount(
                rows, optimizer.weights[feature_ids][cols] * values, len(labels)
            )
            + bias
        )
        errors = sigmoid(log_odds) - labels
        optimizer.step(
            feature_ids, np.bincount(cols, errors[rows] * values, len(feature_ids))
        )
    return {"texts": [len(texts)], "weights": [optimizer.weights.tobytes()]}


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a quality classifier on rows of ``doc_id`` and ``text``.

    Labeller accuracies are estimated from the votes on all rows, including duplicates. The
    classifier is trained on a sample of at most ``max_documents`` documents and ``max_bytes`` of
    text: one model is fitted per shard, and the weights are averaged. A model fitted to an empty
    table accepts every text that contains a word.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    texts_df = select_texts(docs)
    patterns, counts = _count_vote_patterns(texts_df, labellers)
    accuracies = estimate_accuracies(patterns, counts)
    expected_good = counts @ posterior_labels(patterns, accuracies)
    bias = float(np.log((expected_good + 1) / (counts.sum() - expected_good + 1)))

    sampled_ids = sample_ids(
        docs.select(col("doc_id").cast("long")).distinct(), max_documents
    )
    sample_df = sample_texts(texts_df, sampled_ids, max_bytes)
    shards_df = sample_df.withColumn("shard", floor(col("place") / _TEXTS_PER_SHARD))
    fit_shard = partial(
        _fit_scorer, labellers=labellers, accuracies=accuracies, bias=bias
    )
    models = sorted(
        map_groups(
            shards_df, "shard", fit_shard, "texts long, weights binary"
        ).collect()
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    sample_size = sum(row.texts for row in models)
    for row in models:
        weights += np.frombuffer(row.weights, np.float32) * (row.texts / sample_size)
    return QualityModel(weights, bias, dict(zip(labellers, accuracies.tolist())))
