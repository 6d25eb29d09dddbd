"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word of each sentence as toxic or not. It is trained on word labels derived from
annotated spans or, when only documents are labelled, from *cues*: stems that distinguish toxic
documents. Forward-backward marginals give the span offsets. The score combines their sums over the
whole document and over its most toxic passage, so a toxic passage in a long text is not diluted.

Fitting uses a bounded sample of the labelled documents. Tagging reads every word of every
document and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from salesmart.llm.arrays import (
    counts_to_offsets,
    to_list_column,
    offsets_to_row_indices,
    sigmoid,
)
from salesmart.llm.crf import ChainBatch, Crf, fit_crf
from salesmart.llm.documents import select_texts
from salesmart.llm.fitting import make_batch_slices, sample_ids, sample_texts
from salesmart.llm.tasks import Batches, Columns, limit_batch_bytes, map_batches
from salesmart.llm.words import CharClass, Words, hash_features

_FEATURE_BITS = 20
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MAX_SENTENCE_WORDS = 128
_PASSAGE_WORDS = 200
_TEXTS_PER_BATCH = 32
# Thresholds for a cue: minimum toxic document frequency, and minimum lift over clean texts.
_CUE_TEXTS, _CUE_LIFT = 3, 16
_NEAR_COPIES, _SKETCH_PHRASES = 2, 15


def _hash_stems(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefixes, which serve as stems shared by inflected forms."""
    ends = (np.minimum(words.starts + length, words.ends) for length in _STEM_LENGTHS)
    return [words.hashes, *(words.hash_between(words.starts, end) for end in ends)]


def _build_chains(words: Words) -> ChainBatch:
    """Build CRF chains from sentences. A word's features are its stems and left/right bigrams."""
    positions = np.arange(len(words))
    is_first = ~words.earlier(words.kinds[words.ends] != CharClass.SENTENCE_END.value)
    is_first = (
        positions - np.maximum.accumulate(positions * is_first)
    ) % _MAX_SENTENCE_WORDS == 0
    prev_hashes = words.earlier(words.hashes)
    next_hashes = np.roll(words.hashes * ~is_first, -1)
    bigrams = [
        words.hashes ^ (neighbour >> 1) for neighbour in (prev_hashes, next_hashes)
    ]
    return ChainBatch(
        hash_features([*_hash_stems(words), *bigrams], _FEATURE_BITS), is_first
    )


def _compute_severity(words: Words, odds: np.ndarray) -> np.ndarray:
    """Score each text by the expected toxic word count in its worst and its average passage."""
    marginals = odds / (1 + odds)
    counts = np.diff(words.bounds)
    passage_mean = words.sum_by_text(marginals) / (counts / _PASSAGE_WORDS + 0.5)
    # Integer sums are exact, so a text's score does not depend on other texts in the batch.
    prefix_sums = np.append(0, np.cumsum((marginals * 2**30).astype(np.int64)))
    ends = np.arange(1, len(words) + 1)
    starts = np.maximum(ends - _PASSAGE_WORDS, words.bounds[words.text_numbers])
    passage_sums = prefix_sums[ends] - prefix_sums[starts]
    passage_max = np.zeros(len(counts))
    passage_max[counts > 0] = (
        np.maximum.reduceat(passage_sums, words.bounds[:-1][counts > 0]) / 2**30
    )
    return np.log1p(passage_max) + np.log1p(passage_mean)


def _extract_toxic_spans(words: Words, odds: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive words with a toxic probability of at least 0.5."""
    is_toxic = odds >= 1
    is_continuation = is_toxic & words.earlier(is_toxic)
    first_words = np.flatnonzero(is_toxic & ~is_continuation)
    last_words = np.flatnonzero(is_toxic & ~np.roll(is_continuation, -1))
    text_starts = words.text_starts[words.text_numbers[first_words]]
    max_odds = np.maximum.reduceat(odds, first_words)
    fields = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
        max_odds / (1 + max_odds),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return to_list_column(spans, np.searchsorted(first_words, words.bounds))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger with a logistic ``calibration`` that maps marginals to a document score."""

    crf: Crf
    calibration: np.ndarray

    def tag(self, docs_df: DataFrame) -> DataFrame:
        """Return a ``score`` from 0 to 1 and toxic ``spans`` per row of ``doc_id`` and ``text``.

        A span has zero-based ``start`` and ``end`` offsets in code points, and the highest
        ``probability`` of its words. Results depend only on the text. A text without words has no
        spans and a score near 0.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)

        def tag_batches(batches: Batches) -> Iterator[Columns]:
            for batch in limit_batch_bytes(batches, "text"):
                words = Words(batch["text"].to_pylist())
                odds = broadcast_model.value.crf.odds(_build_chains(words))
                intercept, slope = broadcast_model.value.calibration
                scores = sigmoid(intercept + slope * _compute_severity(words, odds))
                yield {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "spans": _extract_toxic_spans(words, odds),
                }

        spans_type = "array<struct<start: long, end: long, probability: double>>"
        return map_batches(
            select_texts(docs_df),
            tag_batches,
            f"doc_id long, score double, spans {spans_type}",
        )


def _distinct_stems(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct stems of each distinct text as a flat array, with per-text offsets.

    Only the first two texts in a group of near-duplicates are kept; otherwise all their words would
    look like cues. Near-duplicates share most of a bottom-k MinHash sketch of their word 4-grams.
    """
    texts = sorted(set(texts))
    text_stems = []
    phrase_counts = Counter()
    for batch in make_batch_slices(len(texts), _TEXTS_PER_BATCH):
        words = Words(texts[batch])
        hashes = np.column_stack([words.phrases(4), *_hash_stems(words)])
        for text_hashes in np.split(hashes, words.bounds[1:-1]):
            sketch = np.unique(text_hashes[:, 0])[:_SKETCH_PHRASES].tolist()
            phrase_counts.update(sketch)
            if 2 * sum(
                phrase_counts[phrase] > _NEAR_COPIES for phrase in sketch
            ) <= len(sketch):
                text_stems.append(np.unique(text_hashes[:, 1:]))
    return np.concatenate([np.empty(0, np.uint64), *text_stems]), counts_to_offsets(
        [*map(len, text_stems)]
    )


def _score_stems(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each stem's log-likelihood ratio minus the log of the number of stems tested.

    The counts are per-class document frequencies. ``base_rate`` is the toxic fraction expected by
    chance.
    """
    precision = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-12, 1 - 1e-12
    )
    llr = toxic_counts * np.log(precision / base_rate) + clean_counts * np.log(
        (1 - precision) / (1 - base_rate)
    )
    is_specific = (toxic_counts >= _CUE_TEXTS) & (
        toxic_counts * (1 - base_rate) >= _CUE_LIFT * clean_counts * base_rate
    )
    return llr * is_specific - np.log(np.count_nonzero(toxic_counts > 1) + 1)


def _find_toxic_stems(texts: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the stems that are significantly overrepresented in toxic texts.

    Toxic terms in a less common language are significant only among the toxic texts that no cue
    covers yet, so those texts are rescored repeatedly, greedily adding one cue at a time.
    """
    occurrences, offsets = _distinct_stems(texts[is_toxic])
    stems, occurrences = np.unique(occurrences, return_inverse=True)
    text_indices = offsets_to_row_indices(offsets)
    clean_stems, clean_offsets = _distinct_stems(texts[~is_toxic])
    clean_stems.sort()
    clean_counts = np.searchsorted(clean_stems, stems, "right") - np.searchsorted(
        clean_stems, stems
    )

    def score_on_uncovered_texts(cue_mask: np.ndarray) -> np.ndarray:
        is_uncovered = ~np.isin(text_indices, text_indices[cue_mask[occurrences]])
        toxic_counts = np.bincount(occurrences[is_uncovered], minlength=len(stems))
        # The base rate is the toxic fraction of texts for a common stem, and of stems for a rare one.
        text_totals = len(np.unique(text_indices[is_uncovered])), len(clean_offsets) - 1
        stem_totals = toxic_counts.sum(), len(clean_stems)
        base_rates = (
            (num_toxic + 1) / (num_toxic + num_clean + 2)
            for num_toxic, num_clean in (text_totals, stem_totals)
        )
        return _score_stems(toxic_counts, clean_counts, max(base_rates))

    is_cue = score_on_uncovered_texts(np.zeros(len(stems), bool)) > 0
    while (scores := score_on_uncovered_texts(is_cue)).max(initial=0) > 0:
        is_cue[scores.argmax()] = True
    return stems[is_cue]


def _calibrate(
    severity: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized toward a prior.

    Without training data, the prior scores a text with a few high-confidence toxic words as toxic.
    """
    prior, l2_penalty = np.array([-7.0, 4.0]), 0.25
    features = np.column_stack([np.ones(len(severity)), severity])
    coefficients = prior
    for _ in range(100):
        scores = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - is_toxic)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * weights * scores * (1 - scores)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, 2 * np.abs(step).max())
    return coefficients


def _fit_model(
    sample: pa.Table, label_words: Callable[[Words, slice], np.ndarray]
) -> ToxicityModel:
    texts, is_toxic, weights = (
        sample[name].to_numpy() for name in ("text", "toxic", "weight")
    )

    def iter_batches() -> Iterator[tuple[Words, slice]]:
        return (
            (Words(texts[rows]), rows)
            for rows in make_batch_slices(len(texts), _TEXTS_PER_BATCH)
        )

    examples = (
        (_build_chains(words), label_words(words, rows))
        for words, rows in iter_batches()
    )
    crf = fit_crf(examples, 1 << _FEATURE_BITS)
    severity = np.zeros(len(texts))
    for words, rows in iter_batches():
        severity[rows] = _compute_severity(words, crf.odds(_build_chains(words)))
    return ToxicityModel(crf, _calibrate(severity, is_toxic, weights))


def _sample_stratified(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample up to half of ``max_documents`` per class, with an inverse-probability ``weight``."""
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    max_per_class = max_documents // 2
    toxic_df, clean_df = (
        sample_ids(labels_df.filter(col("toxic") == label), max_per_class).withColumn(
            "weight", lit(max(1.0, class_counts.get(label, 0) / max_per_class))
        )
        for label in (True, False)
    )
    return (
        sample_texts(select_texts(docs_df), toxic_df.union(clean_df), max_bytes)
        .toArrow()
        .sort_by("lot")
    )


def fit_from_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model from document-level labels: ``doc_id``, and ``toxic`` as 0 or 1.

    Words in toxic documents are labelled toxic if they match a cue. At most ``max_documents``
    labelled documents and ``max_bytes`` of text are used. Null labels and ids are ignored, and
    conflicting labels resolve to toxic. Without toxic examples, the model flags nothing.
    """
    valid_df = labels_df.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = _sample_stratified(docs_df, doc_labels_df, max_documents, max_bytes)
    is_toxic = sample["toxic"].to_numpy()
    cues = _find_toxic_stems(sample["text"].to_numpy(), is_toxic)

    def label_words(words: Words, rows: slice) -> np.ndarray:
        return (
            np.isin(_hash_stems(words), cues).any(axis=0)
            & is_toxic[rows][words.text_numbers]
        )

    return _fit_model(sample, label_words)


def fit_from_spans(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model from annotations: one row per ``doc_id``, with ``spans`` of ``start`` and ``end``.

    Words that start inside a span are labelled toxic, and a document without spans is clean. Null
    spans and ids are ignored. The sample limits are the same as in ``fit_from_labels``.
    """
    valid_df = annotations_df.select(col("doc_id").cast("long"), "spans").dropna()
    sample = _sample_stratified(
        docs_df,
        valid_df.withColumn("toxic", size("spans") > 0),
        max_documents,
        max_bytes,
    )
    spans = sample["spans"].to_pylist()

    def label_words(words: Words, rows: slice) -> np.ndarray:
        in_span = np.zeros(len(words.kinds), bool)
        for text_mask, text_spans in zip(
            np.split(in_span, words.text_starts[1:]), spans[rows]
        ):
            for span in text_spans:
                text_mask[span["start"] : span["end"]] = True
        return in_span[words.starts]

    return _fit_model(sample, label_words)
