"""Word shingle sets, b-bit MinHash signatures and multi-index hashing keys for near-duplicate detection.

The probability that two signatures match at a position approximates the Jaccard similarity of their sets.
By the pigeonhole principle, if two signatures within Hamming distance r are split into m chunks, some
chunk has at most r // m mismatches (Norouzi, Punjani and Fleet, 2012). Each signature therefore gets one
key per chunk and per way of masking that many positions, so every pair within distance r shares a key.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm.arrays import lengths_to_offsets, padded, concat_ranges, mix64, sums
from ordermart.llm.words import NOT_SPACE, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature generation for near-duplicate detection.

    The search radius is the smallest for which a pair exactly at `similarity_percent` has a false negative
    probability of at most `miss_rate`. That probability falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    chunks: int = 26
    chunk_length: int = 6
    bits: int = 8
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.bits <= 8
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                "A shingle needs a word, a place 1 to 8 bits, and the similarity 1 to 100 percent."
            )
        if self.radius // self.chunks >= self.chunk_length:
            raise ValueError("At so low a similarity every pair would be a candidate.")

    @property
    def length(self) -> int:
        """Number of hash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """Maximum Hamming distance between the signatures of a candidate pair."""
        p_mismatch = (1 - self.similarity_percent / 100) * (1 - 2**-self.bits)
        recall = 0.0
        for radius in range(self.length):
            recall += (
                comb(self.length, radius)
                * p_mismatch**radius
                * (1 - p_mismatch) ** (self.length - radius)
            )
            if recall >= 1 - self.miss_rate:
                return radius
        return self.length

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, as flat values and offsets.

        A non-empty text with fewer than `shingle_words` words yields one short shingle.
        """
        words = split_words(texts, NOT_SPACE)
        lengths = np.diff(words.bounds)
        pad_width = self.shingle_words
        padded_hashes, _ = padded(words.hashes()[words.ids], words.bounds, pad_width)
        window_hashes = np.zeros(len(padded_hashes) - pad_width, np.uint64)
        for step in range(self.shingle_words):
            window_hashes += padded_hashes[step : step + len(window_hashes)]
            window_hashes *= _MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(32)

        counts = np.maximum(lengths - self.shingle_words + 1, np.minimum(lengths, 1))
        shingles = window_hashes[
            concat_ranges(
                words.bounds[:-1] + pad_width * np.arange(1, len(texts) + 1), counts
            )
        ]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], lengths_to_offsets(
            sums(is_new[:-1], offsets, np.int64)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set. Each value is a b-bit hash of the set's minimum under one permutation."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        seeds = mix64(np.arange(1, self.length + 1, dtype=np.uint64))
        elements = mix64(shingles).astype(np.uint32) | np.uint32(1)
        min_hashes = np.zeros((self.length, len(non_empty)), np.uint64)
        permuted = np.empty_like(elements)
        for position, factor in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            min_hashes[position, non_empty] = np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), starts
            )
        return (mix64(min_hashes.T + seeds) >> np.uint64(64 - self.bits)).astype(
            np.uint8
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit index keys per signature."""
        chunks = signatures.reshape(len(signatures), self.chunks, self.chunk_length)
        subsets = list(
            combinations(
                range(self.chunk_length), self.chunk_length - self.radius // self.chunks
            )
        )
        seeds = mix64(
            np.arange(1, len(subsets) * self.chunks + 1, dtype=np.uint64)
        ).reshape(len(subsets), -1)
        keys = []
        for key, positions in zip(seeds, subsets, strict=True):
            for position in positions:
                key = key * _MULTIPLIER + chunks[:, :, position]
            keys.append(key)
        return np.hstack(keys).view(np.int64)


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set, used to detect identical sets."""
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.binary())
