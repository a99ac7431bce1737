"""Tokenize a batch of texts without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm.arrays import unpack

# Character classes that behave identically on code points and on UTF-8 bytes, in both Python and Java.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text `i` are `vocabulary[ids[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array, *char_classes: str) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text into maximal runs of a single character class.

    Each character is assigned to its first match in `char_classes`. Unmatched characters are delimiters.
    """
    data, text_offsets = unpack(texts, np.uint8)
    lowercased = data.tobytes().lower()
    class_ids = np.frombuffer(
        lowercased.translate(_build_byte_class_table(char_classes)), np.uint8
    )

    is_boundary = np.zeros(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(lowercased)],
    )

    is_word = class_ids[offsets[:-1]] > 0
    words = runs.filter(pa.array(is_word)).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(offsets[:-1][is_word], text_offsets),
    )


def _build_byte_class_table(char_classes: tuple[str, ...]) -> bytes:
    pattern = re.compile("|".join(f"({char_class})" for char_class in char_classes))
    return bytes(
        match.lastindex if (match := pattern.match(chr(byte))) else 0
        for byte in range(256)
    )
