"""The label model recovers labeller accuracies, and the scorer classifies held-out text quality."""

import numpy as np
import pytest

from salesmart.llm.quality import BAD, LABELLERS, estimate_accuracies, fit_quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

# Corruptions that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}=^=" for word in words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " > ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(words[:6] * len(words)),
    lambda words: " ".join(word for word in words[:5] for _ in words),
]


def make_sample_text(seed):
    if seed % 6:
        return generate_text(seed, 1 + seed % 200)
    return TEXT_CORRUPTIONS[seed % 5](generate_text(seed, 30 + seed % 100).split(" "))


TRAINING = [(seed, make_sample_text(seed)) for seed in range(900)]
HELD_OUT = [(seed, make_sample_text(seed)) for seed in range(1000, 1400)]


def accepted(spark, model, rows):
    scored = documents(spark, rows).select("doc_id", model.score(spark)).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    return {doc_id for doc_id, score in scored if score >= 0.5}


def test_accuracies_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(accuracies, abs=0.015)


def test_classifies_held_out_texts_correctly_despite_noisy_labeller(spark):
    noisy_labeller = {"odd_length": (BAD, lambda text: text.word_count % 2 == 1)}
    model = fit_quality(
        documents(spark, TRAINING), {**LABELLERS, **noisy_labeller}, max_documents=600
    )
    assert (
        model.accuracies["odd_length"]
        < 0.5
        < min(model.accuracies[name] for name in LABELLERS)
    )
    assert accepted(spark, model, HELD_OUT) == {
        doc_id for doc_id, _ in HELD_OUT if doc_id % 6
    }


def test_rejects_only_texts_without_words_in_clean_corpus(spark):
    clean_rows = [(1000 + doc_id, text) for doc_id, text in TRAINING if doc_id % 6]
    clean_rows += [(None, generate_text("long", 300_000)), clean_rows[0]]
    rows = [*enumerate(EDGE_CASE_TEXTS), *clean_rows]
    accepted_ids = accepted(spark, fit_quality(documents(spark, rows)), rows)
    assert accepted_ids >= {
        doc_id for doc_id, _ in clean_rows
    } and accepted_ids.isdisjoint([0, 1, 2, 3, 8])


def test_empty_input(spark):
    model = fit_quality(documents(spark, []))
    assert accepted(spark, model, []) == set()
    assert accepted(spark, model, [(1, "Anything"), (2, None)]) == {1}
