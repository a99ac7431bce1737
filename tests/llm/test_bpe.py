"""Test the BPE encoder against tiktoken and a naive implementation, and check lossless round trips."""

import base64
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from ordermart.llm.bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    MinSegmentTrees,
    Tokenizer,
    decoded_bytes,
    encode_documents,
    packed_ids,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_encode(tokens, piece):
    parts = [piece] if piece in tokens else [bytes([byte]) for byte in piece]
    while pairs := [
        (tokens.index(a + b), i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in tokens
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [tokens.index(part) for part in parts]


def test_document_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, library):
    rows = [
        *make_edge_case_rows(),
        (1, "It's <|endoftext|> we'll   see\n\n 12345 日本語のテキスト  "),
    ]
    encoded = encode_documents(corpus(spark, rows), tokenizer)
    result = encoded.select(
        "*", packed_ids("token_ids"), decoded_bytes("token_ids", tokenizer)
    )

    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        return (
            doc_id,
            len(ids),
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )

    assert_same_rows(result.collect(), [make_expected_row(*row) for row in rows])


def test_random_text_encoding_matches_tiktoken(tokenizer, library):
    rng = random.Random(1)
    characters = (
        "aab ee'st\n\t\r 01²½é\u0301ß中\U0001f44d\x00\x1c\x85\xa0\u2003\ufeff.!"
    )
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(3_000)
    ]
    assert tokenizer.encode(texts).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_naive_bpe_with_ties_and_random_ranks(seed):
    rng = random.Random(seed)

    def generate_string(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(2, length_limit)))

    tokens = list(
        dict.fromkeys(
            [*SINGLE_BYTES, *(generate_string(6).encode() for _ in range(25))]
        )
    )
    pieces = [generate_string(70) for _ in range(100)]
    assert Tokenizer(tokens).encode(pieces).to_pylist() == [
        naive_bpe_encode(tokens, p.encode()) for p in pieces
    ]


def test_segment_trees_return_leftmost_minimum_after_updates():
    rng = np.random.default_rng(0)
    rows = np.arange(20)
    ranks = rng.integers(5, size=(20, 16))
    trees = MinSegmentTrees(ranks)
    for _ in range(100):
        positions = rng.integers(16, size=20)
        ranks[rows, positions] = rng.integers(9, size=20)
        trees.update(rows, positions, ranks[rows, positions])
        assert np.array_equal(
            trees.minimum(rows), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )


def test_handles_empty_corpus_and_empty_documents(spark, tokenizer):
    assert encode_documents(corpus(spark, []), tokenizer).isEmpty()
    assert tokenizer.decode(tokenizer.encode(["", ""])).to_pylist() == [b"", b""]


def test_rejects_vocabulary_missing_a_byte():
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(SINGLE_BYTES[1:])
