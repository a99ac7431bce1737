"""Test the suffix array against a naive sort, and line deduplication against brute-force comparison."""

import hashlib
import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from ordermart.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from ordermart.llm.suffix_array import SuffixArray
from ordermart.sources.scratch import working_tables
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_prose
from tests.marketplaces import make_df


def brute_force_line_dedup(rows, min_lines, min_chars):
    def sort_key(row):
        return row[0] is None, row[0], hashlib.md5((row[1] or "").encode()).digest()

    seen_suffixes, results = [], {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed = text.split("\n") if text else [], set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines and len("\n".join(run)) >= min_chars:
                removed.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            deduplicated_text if removed else text,
        )
    return [results[row] for row in rows]


def test_suffix_array_sorts_suffixes_and_finds_longest_previous_matches(spark):
    rng = random.Random(7)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randrange(1, 25)) for _ in range(25)
    ] + [[0, 1] * 7]
    suffixes = {
        100 * n + i: sequence[i:]
        for n, sequence in enumerate(sequences)
        for i in range(len(sequence))
    }
    first_positions = {
        suffix[0]: position for position, suffix in reversed(suffixes.items())
    }
    rows = [
        (position, suffix[0], first_positions[suffix[0]])
        for position, suffix in suffixes.items()
    ]

    def find_longest_repeat(position):
        lcp_lengths = {
            i: len(commonprefix([suffixes[position], other]))
            for i, other in suffixes.items()
            if i < position
        }
        return (
            position,
            max(lcp_lengths, key=lcp_lengths.get),
            max(lcp_lengths.values()),
        )

    with working_tables(spark, "test") as store:
        suffix_array = SuffixArray.build(
            make_df(spark, "position long, symbol long, first long", rows), store
        )
        sorted_rows = suffix_array.suffixes().orderBy("ranks").collect()
        assert [suffixes[row.position] for row in sorted_rows] == sorted(
            suffixes.values()
        )
        expected = [
            find_longest_repeat(position)
            for position in suffixes
            if position not in first_positions.values()
        ]
        assert_same_rows(
            suffix_array.longest_repeats()
            .select("position", "source", "length")
            .collect(),
            expected,
        )


@pytest.mark.parametrize("min_lines, min_chars", [(1, 20), (4, 0)])
def test_line_deduplication_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)

    def generate_text():
        line_pool = [
            "a",
            "a\r",
            "",
            "éé",
            "a line that is long enough alone",
            f"once {rng.random()}",
        ]
        return "\n".join(
            rng.choices(line_pool, [8, 1, 3, 4, 1, 1], k=rng.randrange(1, 15))
        )

    texts = [generate_text() for _ in range(60)]
    texts += [*texts[:10], "\n".join(["again and again"] * 9), "a", "a"]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (951, texts[11]),
    ]
    result = deduplicate_lines(corpus(spark, rows), min_lines, min_chars).drop(
        "removed_runs"
    )
    assert_same_rows(
        result.collect(), brute_force_line_dedup(rows, min_lines, min_chars)
    )


def test_drops_emptied_documents_updates_n_chars_and_preserves_other_columns(spark):
    shared_text = generate_prose(1)
    unique_text = generate_prose(2)
    rows = [
        (1, f"{shared_text}\nEnd"),
        (2, f"{shared_text}\nEnd\n{unique_text}\nEnd"),
        (3, f" \n{shared_text}"),
    ]
    rows += [(4, None), (5, ""), (6, "")]
    documents = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    deduplicated = drop_repeated_lines(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = [rows[0], (2, f"{unique_text}\nEnd"), *rows[3:]]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "n_chars", "lines", "`a.b`").collect(),
        [
            (doc_id, text, None if text is None else len(text), "extra", "extra")
            for doc_id, text in expected
        ],
    )


def test_handles_empty_corpus(spark):
    assert deduplicate_lines(corpus(spark, [])).isEmpty()
