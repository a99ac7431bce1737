"""Test text statistics against a Python reference, and the label model against votes of known accuracy."""

import random
import re
from collections import Counter

import pytest

from ordermart.llm.quality_rules import (
    LabelModel,
    Rule,
    drop_low_quality,
    evaluate_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    parts = [
        "a",
        "b",
        "A",
        "é",
        "\U0001f44d",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(parts, k=rng.randrange(300)))) for n in range(200)),
    ]
    rows += [(300, generate_prose(1, 49)), (301, generate_prose(1, 50))]
    rows += [
        (
            302 + extra,
            f"{generate_prose(2, 25)} {generate_prose(3, 49 + extra)} {generate_prose(2, 25)}",
        )
        for extra in (0, 1)
    ]
    result = evaluate_quality(corpus(spark, rows))
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS).collect(),
        [(n, *compute_expected_metrics(text or "")) for n, text in rows],
    )
    assert result.filter(
        "base_failed AND kept OR NOT quality_probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_drops_low_quality_documents_but_tolerates_one_weak_negative_vote(spark):
    clean = [generate_prose(seed) for seed in range(40)] + [
        generate_prose(40) + "\nRead on." * 3
    ]
    # Synthetic low-quality text: all caps with exclamation marks, symbols, one repeated word and a menu.
    low_quality = [
        generate_prose(50).upper().replace(" ", "!! "),
        generate_prose(51).replace(" ", "### "),
        "spam " * 80,
    ]
    low_quality.append(" | ".join(generate_prose(52, 240).split()[::3]))
    documents = corpus(spark, enumerate(clean + low_quality))
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert sorted(row.text for row in filtered.collect()) == sorted(clean)
    assert (
        evaluate_quality(documents).filter("doc_id = 40").first().votes.repeated_lines
        == -1
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            corpus(spark, [(seed, generate_prose(seed)) for seed in range(30)])
        ).count()
        == 30
    )


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = random.Random(3)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)
    coverage = (0.9, 0.5, 1.0, 0.7, 0.3)

    def sample_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(
            vote * (rng.random() < vote_rate)
            for vote, vote_rate in zip(votes, coverage)
        )

    model = LabelModel.fit(
        Counter(sample_votes(1 if rng.random() < 0.65 else -1) for _ in range(50_000)),
        5,
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.65, *accuracies), abs=0.015
    )


def test_handles_empty_corpus_and_rejects_too_many_rules(spark):
    assert evaluate_quality(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(corpus(spark, []), [Rule(f"rule_{i}") for i in range(13)])
