"""CRF inference matches brute force, and the tagger detects injected words in held-out texts."""

import random
import re
from itertools import product

import numpy as np
import pytest

from salesmart.llm.crf import ChainBatch, Crf
from salesmart.llm.toxicity import fit_from_labels, fit_from_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import table

# Fictional insults injected into synthetic texts.
INSULTS = ["grobnak", "snivvel", "yuckwort", "flimflub"]
INSULT_PATTERN = re.compile("(?:{0})(?: (?:{0}))*".format("|".join(INSULTS)))


def make_sample_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split(" ")
    for _ in range(3 * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TRAINING_DOCS = [(seed, make_sample_text(seed)) for seed in range(500)]
HELD_OUT_DOCS = {seed: make_sample_text(seed) for seed in range(500, 700)}


def labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, toxic int", rows))


def assert_detects_injected_spans(spark, model):
    tagged = model.tag(documents(spark, HELD_OUT_DOCS.items())).collect()
    assert len(tagged) == len(HELD_OUT_DOCS)
    for doc_id, score, spans in tagged:
        expected_spans = [
            match.span() for match in INSULT_PATTERN.finditer(HELD_OUT_DOCS[doc_id])
        ]
        assert [(span.start, span.end) for span in spans] == expected_spans
        assert (score >= 0.5) == bool(expected_spans)


@pytest.fixture(scope="module")
def model(spark):
    training_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_DOCS]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (10**6, 1), (600, 1)]
    docs_df = documents(
        spark, [*TRAINING_DOCS, TRAINING_DOCS[0], (600, None), (None, "no id")]
    )
    return fit_from_labels(docs_df, labels(spark, training_labels + edge_case_labels))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=6), rng.normal(size=(2, 2)), bias=-0.5)
    chains = ChainBatch(rng.integers(6, size=(2, 9)), np.isin(np.arange(9), [0, 5, 6]))
    non_start_indices = np.flatnonzero(~chains.is_first)
    normalizer = 0
    marginals = np.zeros(9)
    transitions = np.zeros((2, 2))
    for tags in np.array(list(product([0, 1], repeat=9))):
        tag_pairs = tags[non_start_indices - 1], tags[non_start_indices]
        emission_score = tags @ (crf.weights[chains.slots].sum(axis=0) + crf.bias)
        weight = np.exp(emission_score + crf.transitions[tag_pairs].sum())
        normalizer = normalizer + weight
        marginals = marginals + weight * tags
        np.add.at(transitions, tag_pairs, weight)
    assert crf.expectations(chains)[0] == pytest.approx(marginals / normalizer)
    assert crf.expectations(chains)[1] == pytest.approx(transitions / normalizer)


def test_locates_spans_from_document_labels_alone(spark, model):
    assert_detects_injected_spans(spark, model)


def test_many_toxic_near_duplicates_do_not_cause_false_positives(spark):
    near_duplicates = [
        (1000 + 5 * seed, replace_random_words(make_sample_text(145), 1, seed))
        for seed in range(250)
    ]
    labels_df = labels(
        spark,
        [
            (doc_id, int(doc_id % 5 == 0))
            for doc_id, _ in TRAINING_DOCS + near_duplicates
        ],
    )
    model = fit_from_labels(
        documents(spark, TRAINING_DOCS + near_duplicates), labels_df
    )
    scores = dict(
        model.tag(documents(spark, HELD_OUT_DOCS.items())).drop("spans").collect()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(500, 700, 5)
    )


def test_trains_from_annotated_spans_within_sample_limits(spark):
    rows = [
        (n, [match.span() for match in INSULT_PATTERN.finditer(text)])
        for n, text in TRAINING_DOCS
    ]
    spans_df = table(
        spark, "doc_id long, spans array<struct<start: int, end: int>>", rows
    )
    model = fit_from_spans(
        documents(spark, TRAINING_DOCS), spans_df, max_documents=150, max_bytes=60_000
    )
    assert_detects_injected_spans(spark, model)


def test_edge_case_rows_and_insults_at_end_of_very_long_text(spark, model):
    long_text = (
        "😀 " + generate_text("long", 3000) * 100 + " GROBNAK snivvel, yuckwort!"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(20, HELD_OUT_DOCS[500])] * 2,
    ]
    tagged = model.tag(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in tagged] == [True] + [False] * len(
        EDGE_CASE_TEXTS
    ) + [True] * 2
    assert [long_text[start:end] for start, end, _ in tagged[0].spans] == [
        "GROBNAK snivvel, yuckwort"
    ]
    assert tagged[-1] == tagged[-2]


def test_model_trained_on_empty_input_predicts_no_toxicity(spark):
    model = fit_from_labels(documents(spark, []), labels(spark, []))
    assert model.tag(documents(spark, [])).count() == 0
    assert (
        model.tag(documents(spark, HELD_OUT_DOCS.items()))
        .filter("score > 0.01")
        .count()
        == 0
    )
