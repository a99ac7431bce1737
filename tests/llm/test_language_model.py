"""Test that probabilities sum to one, the model uses bidirectional context, and scores are per-token sums."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import language_model
from ordermart.llm.language_model import ModelSettings, score_corpus
from ordermart.llm.perceptron import Perceptron
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows

SMALL_SETTINGS = ModelSettings(
    input_words=30, output_words=12, endings=16, batch_tokens=64, shard_tokens=6_000
)


def generate_patterned_text(seed):
    """Generate synthetic text from three-word phrases whose first word determines the other two."""
    return " ".join(
        f"open{n} mid{n}x close{n}y"
        for n in random.Random(seed).choices(range(8), k=20)
    )


@pytest.fixture(scope="module")
def rows():
    return [(seed, generate_patterned_text(seed)) for seed in range(400)]


@pytest.fixture(scope="module")
def trained(spark, rows):
    return score_corpus(corpus(spark, rows), SMALL_SETTINGS)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, trained):
    words = generate_patterned_text(1_000).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "never seen before",
    ]
    held_out, shuffled, unseen = sorted(
        trained[1].score(corpus(spark, enumerate(texts))).collect()
    )
    # With left context only, every third word would be a one-in-eight guess, giving a perplexity of at least 2.
    assert held_out.pseudo_perplexity < 1.6
    assert 20 < shuffled.pseudo_perplexity and 20 < unseen.pseudo_perplexity < math.inf


def test_probabilities_sum_to_one_over_vocabulary(spark, trained, rows):
    vocabulary = {word for _, text in rows for word in text.split()}
    word_scores = trained[1].score(corpus(spark, enumerate(vocabulary))).collect()
    assert sum(math.exp(row.log_likelihood) for row in word_scores) == pytest.approx(
        1, abs=0.01
    )


def test_scores_do_not_depend_on_partitioning(spark, trained, rows):
    rescored, _ = score_corpus(corpus(spark, rows[::-1]).repartition(5), SMALL_SETTINGS)
    assert np.array(sorted(rescored.collect())) == pytest.approx(
        np.array(sorted(trained[0].collect())), rel=1e-5
    )


def test_untrained_model_scores_edge_cases_by_unigram_frequency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_ONE_IN", 100)
    tokenized = [
        (doc_id, (text or "").encode().lower().split())
        for doc_id, text in make_edge_case_rows()
    ]
    counts = Counter(word for _, words in tokenized for word in words)
    total = counts.total()
    expected = sorted(
        sum(math.log(counts[word] / total) for word in words) for _, words in tokenized
    )

    scores = score_corpus(
        corpus(spark, make_edge_case_rows()), ModelSettings(epochs=0)
    )[0].collect()
    assert_same_rows(
        [row[:2] for row in scores],
        [(doc_id, len(words)) for doc_id, words in tokenized],
    )
    assert sorted(row.log_likelihood for row in scores) == pytest.approx(
        expected, rel=1e-3
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in scores)


@pytest.mark.parametrize(
    "some",
    [[], [(1, None), (2, "")], make_edge_case_rows()],
    ids=["none", "wordless", "odd"],
)
def test_trains_on_empty_and_edge_case_corpora(spark, some):
    scores = score_corpus(corpus(spark, some))[0].collect()
    assert len(scores) == len(some) and all(
        -math.inf < row.log_likelihood <= 0 for row in scores
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Perceptron(
        *(rng.normal(size=shape) for shape in [(5, 4), (5, 1), (3, 5), (3, 1)])
    )
    inputs = rng.normal(size=(4, 6))
    classes = rng.integers(3, size=6)
    param_gradients, input_gradient = network.gradients(inputs, classes)
    for array, gradient in zip([*network, inputs], [*param_gradients, input_gradient]):
        baseline = network.log_probabilities(inputs, classes).mean()
        step = 1e-7 * rng.normal(size=array.shape)
        array += step
        loss_change = baseline - network.log_probabilities(inputs, classes).mean()
        assert loss_change == pytest.approx((gradient * step).sum(), rel=1e-3)
