"""Test the quality classifier's word vectors, pooling, calibration and held-out accuracy."""

import random

import numpy as np
import pytest
import xxhash

from ordermart.llm.documents import select_id_and_text
from ordermart.llm.quality_classifier import (
    ClassifierSettings,
    classify_quality,
    fit_temperature,
    pool_documents,
    word_vectors,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_prose
from tests.marketplaces import make_df

SMALL_SETTINGS = ClassifierSettings(buckets=4_096, steps=600, max_training_rows=250)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def hash_to_bucket(word):
    return xxhash.xxh3_64_intdigest(word.encode()) % SMALL_SETTINGS.buckets


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: excessive punctuation, a pipe-separated menu or one repeated word."""
    text = generate_prose(seed)
    return random.Random(seed).choice(
        [text.replace(" ", "!! "), text.replace(" ", " | "), f"{text.split()[0]} " * 60]
    )


def test_classifies_held_out_documents_regardless_of_partitioning(spark):
    documents = corpus(
        spark,
        [
            (n, generate_prose(n) if n % 4 else generate_low_quality_text(n))
            for n in range(500)
        ],
    )
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    scores = classify_quality(documents, labels, SMALL_SETTINGS).collect()
    errors = [abs(score - (n % 4 > 0)) for n, score in scores if n >= 300]
    assert np.mean(np.array(errors) < 0.5) >= 0.97 and np.mean(errors) < 0.1
    assert_same_rows(
        classify_quality(documents.repartition(5), labels, SMALL_SETTINGS).collect(),
        scores,
    )


def test_same_context_gives_same_word_vector_and_pooling_computes_moments(spark):
    rows = enumerate(
        ["the cat sat", "The dog sat", "one fish swam!", "alone", "the " * 5_000]
    )
    texts = select_id_and_text(corpus(spark, rows))
    vectors = word_vectors(texts, SMALL_SETTINGS)
    cat, dog, fish, alone = (
        vectors[hash_to_bucket(word)] for word in ("cat", "dog", "fish", "alone")
    )
    assert cat @ dog == pytest.approx(1) and abs(cat @ fish) < 0.5 and not alone.any()

    texts = texts.union(select_id_and_text(corpus(spark, [(5, "cat fish " * 2_000)])))
    features = {
        doc_id: np.frombuffer(data, np.float32)
        for doc_id, data in pool_documents(texts, vectors).collect()
    }
    for doc_id, words in {2: ["one", "fish", "swam", "!"], 4: ["the"]}.items():
        doc_vectors = vectors[[hash_to_bucket(word) for word in words]]
        assert features[doc_id][:-3] == pytest.approx(
            np.concatenate([doc_vectors.mean(axis=0), doc_vectors.std(axis=0)]),
            abs=5e-3,
        )
    assert [*features[4][-3:], *features[5][-3:]] == pytest.approx(
        [1, 1, 1, -1, 1, -1], abs=0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_handles_edge_case_documents_and_labels(spark):
    labels = [
        (900, 0),
        (901, None),
        (None, 1),
        (903, 7),
        (905, 0),
        (950, 1),
        (950, 1),
        (951, 0),
        (951, 1),
        (5, 1),
    ]
    scores = classify_quality(
        corpus(spark, make_edge_case_rows()),
        make_labels_df(spark, labels),
        SMALL_SETTINGS,
    ).collect()
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    scores = classify_quality(
        corpus(spark, [(1, generate_prose(1)), (2, None)]),
        make_labels_df(spark, labels),
        SMALL_SETTINGS,
    )
    assert [row.score for row in scores.collect()] == pytest.approx([score, score])


def test_handles_empty_corpus(spark):
    assert classify_quality(
        corpus(spark, []), make_labels_df(spark, [(1, 1)]), SMALL_SETTINGS
    ).isEmpty()
