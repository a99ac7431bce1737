"""Test phrase search against brute-force matching of every n-gram at every word position."""

import random
import re

import pytest

from ordermart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    search_benchmark,
)
from ordermart.llm.phrase_index import build_index
from ordermart.operators import joins
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_prose
from tests.marketplaces import make_df


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def overlap(text, benchmark, ngram_size, slop):
    words = split_words(text)
    spans = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        terms = split_words(item_text)
        for ngram in {
            tuple(terms[i : i + ngram_size])
            for i in range(max(len(terms) - ngram_size + 1, bool(terms)))
        }:
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                remaining = iter(
                    range(start, min(start + len(ngram) + slop, len(words)))
                )
                positions = [
                    next((i for i in remaining if words[i] == term), None)
                    for term in ngram
                ]
                if None not in positions:
                    spans.add((start, positions[-1] + 1))
                    matched_ids.add(item_id)
    covered_positions = {i for start, end in spans for i in range(start, end)}
    return (
        len(words),
        len(covered_positions),
        sorted(matched_ids - {None}),
        sorted(spans),
        bool(covered_positions),
    )


def assert_matches_brute_force(result, rows, benchmark, ngram_size, slop=0):
    expected = [
        (doc_id, *overlap(text, benchmark, ngram_size, slop)) for doc_id, text in rows
    ]
    assert_same_rows(result.drop("row_key").collect(), expected)
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize("slop, broadcast_keys", [(0, 1_000), (2, 0)])
def test_exact_and_proximity_matches_in_many_segments(
    spark, tmp_path, monkeypatch, slop, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(slop)

    def generate_text(min_words, word_limit):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "c", "é", "É", "d7", "e"],
                k=rng.randrange(min_words, word_limit),
            )
        )

    rows = [(n, generate_text(0, 40)) for n in range(300)]
    benchmark = [(n, generate_text(3, 9)) for n in range(15)]
    index = build_index(corpus(spark, rows), str(tmp_path / "index"), segment_bytes=300)
    assert index.select("segment").distinct().count() > 20
    assert_matches_brute_force(
        search_benchmark(index, items(spark, benchmark), 4, slop),
        rows,
        benchmark,
        4,
        slop,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_words = generate_prose(1, 30).split()
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (3, "--\n".join(item_words[5:17])),
    ]
    benchmark = [
        (1, generate_prose(1, 30)),
        (1, generate_prose(1, 30)),
        (10, generate_prose(1, 30)),
        (2, None),
        (3, "?!"),
        (4, "ONE"),
    ]
    benchmark += [
        (None, generate_prose(-2_001, 12)),
        (5, "same " * 12),
        (6, "unheard of"),
        (7, generate_prose(-4_001, 10)),
    ]
    assert_matches_brute_force(
        find_contamination(corpus(spark, rows), items(spark, benchmark)),
        rows,
        benchmark,
        10,
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    documents = corpus(
        spark,
        [
            (1, generate_prose(1)),
            (1, generate_prose(2)),
            (None, generate_prose(1)),
            (None, generate_prose(3)),
            (2, None),
        ],
    )
    decontaminated = drop_contaminated(
        documents, items(spark, [(1, generate_prose(1, 10))])
    )
    assert decontaminated.columns == documents.columns
    assert_same_rows(
        decontaminated.select("doc_id", "text").collect(),
        [(1, generate_prose(2)), (None, generate_prose(3)), (2, None)],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(corpus(spark, []), items(spark, [(1, "a")])).isEmpty()
    assert (
        drop_contaminated(corpus(spark, [(1, "a"), (2, "")]), items(spark, [])).count()
        == 2
    )
