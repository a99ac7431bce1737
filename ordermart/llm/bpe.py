"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranked tokens.

Text is pre-tokenized into pieces with a regex. Within a piece, the adjacent pair that forms the lowest-rank
token is merged, leftmost first, until no merges remain. A segment tree over the piece's byte positions
holds that pair at its root, and each merge updates three leaves, so a piece of n bytes takes O(n log n)
steps. Each distinct piece in a batch is encoded once, and merges are vectorized across pieces of similar
length, with one matrix row per piece. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName
from ordermart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    pack,
    slice_by_size,
    concat_ranges,
    split_batches,
    unpack,
)
from ordermart.llm.documents import select_id_and_text

# The split pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_NO_TOKEN = 2**31 - 1
_TEXT_BATCH_BYTES = 2 * 1024**2
_LEAVES_PER_BATCH = 2**16


class Tokenizer:
    """Byte-level BPE tokenizer that uses ranks as token ids. The vocabulary must contain all 256 single bytes."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        merges[_NO_TOKEN << 32 | _NO_TOKEN] = _NO_TOKEN
        self._pairs, self._merged = np.array(sorted(merges.items())).T.copy()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._tokens = pa.array(tokens, pa.large_binary())
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. `folder` defaults to `$TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(
                f"The ranks in {name} do not count up from 0 without gaps."
            )
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces_by_text = [
            pa.array(self._pattern.findall(text), pa.large_string()) for text in texts
        ]
        pieces = (
            pa.chunked_array(pieces_by_text, pa.large_string())
            .combine_chunks()
            .dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary.cast(pa.large_binary()))
        ids, piece_offsets = flatten_list_array(encoded.take(pieces.indices))
        return to_list_array(
            ids,
            piece_offsets[
                lengths_to_offsets([len(text_pieces) for text_pieces in pieces_by_text])
            ],
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Out-of-vocabulary ids raise an error."""
        ids, offsets = flatten_list_array(token_ids)
        data, token_offsets = unpack(self._tokens.take(ids), np.uint8)
        return pack(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. A piece in the vocabulary maps to one token, even if no merge sequence produces it."""
        data, offsets = unpack(pieces, np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        token_at[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )

        depths = np.where(
            token_at[starts] == _NO_TOKEN, np.ceil(np.log2(lengths)), 0
        ).astype(int)
        for depth in np.unique(depths[depths > 0]):
            bucket = np.flatnonzero(depths == depth)
            width = 1 << int(depth)
            for batch_slice in slice_by_size(
                np.full(len(bucket), width), _LEAVES_PER_BATCH
            ):
                batch = bucket[batch_slice]
                positions = concat_ranges(starts[batch], lengths[batch])
                mask = np.arange(width) < lengths[batch, None]
                byte_ids = np.full(mask.shape, _NO_TOKEN)
                byte_ids[mask] = self._byte_ids[data[positions]]
                token_at[positions] = self._merge(byte_ids)[mask]

        is_token_start = token_at != _NO_TOKEN
        return to_list_array(
            token_at[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def _merge(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply all merges to one piece per row. Each token is stored at the position of its first byte."""
        n_rows, width = byte_ids.shape
        # Pad each side with a sentinel column so that every token has two neighbours.
        tokens = np.pad(byte_ids, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
        trees = MinSegmentTrees(self._rank(tokens[:, 1:-1], tokens[:, 2:]))
        flat = tokens.ravel()
        prev_index = np.arange(flat.size) - 1
        next_index = np.arange(flat.size) + 1
        rows = np.arange(n_rows)
        while len(rows := rows[trees.minimum(rows)[0] != _NO_TOKEN]):
            merged, position = trees.minimum(rows)
            row_offsets = rows * (width + 2) + 1
            left = row_offsets + position
            right = next_index[left]
            predecessor = prev_index[left]
            successor = next_index[right]
            flat[left], flat[right] = merged, _NO_TOKEN
            next_index[left], prev_index[successor] = successor, left
            trees.update(rows, right - row_offsets, flat[right])
            # The first token has no preceding pair, so clamp to leaf 0; the next update overwrites that leaf.
            trees.update(
                rows,
                np.maximum(predecessor - row_offsets, 0),
                self._rank(flat[predecessor], merged),
            )
            trees.update(rows, position, self._rank(merged, flat[successor]))
        return tokens[:, 1:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)


class MinSegmentTrees:
    """One min segment tree per row of a rank matrix, whose width must be a power of two.

    Each node packs a rank into its high 32 bits and a position into its low 32 bits, so nodes compare
    by rank, with ties broken by the leftmost position.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        n_rows, self._width = ranks.shape
        levels = [ranks << 32 | np.arange(self._width)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        self._nodes = np.hstack(
            [np.zeros((n_rows, 1), np.int64), *reversed(levels)]
        ).ravel()
        self._heights = np.arange(len(levels))[:, None]

    def minimum(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of `rows`."""
        roots = self._nodes[rows * 2 * self._width + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set one leaf in each of `rows` and recompute its ancestors as a running minimum over the path's siblings."""
        row_offsets = rows * 2 * self._width
        path = (positions + self._width) >> self._heights
        values = np.vstack(
            [ranks << 32 | positions, self._nodes[row_offsets + (path[:-1] ^ 1)]]
        )
        self._nodes[row_offsets + path] = np.minimum.accumulate(values)


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, with_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for every row, including rows with null or duplicate ids.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text.

    `with_bytes` adds the `packed_ids` and `decoded_bytes` columns, computed one small batch at a time.
    Use the functions of the same names for stored ids: on this result, they need a second Python worker per task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_TEXT_BATCH_BYTES):
            ids = tokenizer.encode(batch["text"].to_pylist())
            binary_columns = (
                {
                    "packed_ids": _pack_token_ids(ids),
                    "decoded_bytes": tokenizer.decode(ids),
                }
                if with_bytes
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **binary_columns}
            )

    texts = select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))
    extra_fields = ", packed_ids binary, decoded_bytes binary" if with_bytes else ""
    encoded = texts.mapInArrow(
        encode, f"doc_id long, token_ids array<int>{extra_fields}"
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        *encoded.columns[1:],
    )


def decoded_bytes(token_ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids to bytes. A null list decodes to empty bytes."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return F.arrow_udf(decode, "binary")(token_ids)


def packed_ids(token_ids: ColumnOrName) -> Column:
    """Pack token ids as little-endian uint32 values, the format that training data loaders memory-map."""
    return F.arrow_udf(_pack_token_ids, "binary")(token_ids)


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    return pack(ids.to_numpy().astype("<i4", copy=False), offsets)
