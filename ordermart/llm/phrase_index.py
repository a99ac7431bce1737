"""Build a positional inverted index of a corpus, store it as Parquet, and search it for phrases.

The corpus is indexed in segments of a few megabytes, each by the task that reads it, so indexing needs
no shuffle and posting lists are bounded by the segment size, even for common terms. Positions are relative
to the segment. The position before each document is reserved for a boundary term, whose row also
lists the segment's documents.

A search routes each phrase only to the segments that contain its rarest term. That term's positions, minus
its offset in the phrase, are the candidate starts, which are then filtered by the other terms, rarest first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    parent_indices,
    slice_by_size,
    concat_ranges,
    split_batches,
    combine_chunks,
)
from ordermart.llm.documents import select_id_and_text, row_key
from ordermart.llm.words import LETTER_OR_DIGIT, split_words
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.parquet_files import write_parquet
from ordermart.sources.scratch import materialize

BOUNDARY = ""
SEGMENT_BYTES = 6 * 1024**2

_CANDIDATES_PER_BATCH = 2**20
_POSTINGS_SCHEMA = (
    "segment long, term string, frequency int, positions array<int>,"
    " documents array<struct<doc_id: long, row_key: long, n_words: long>>"
)
_MATCHES_SCHEMA = (
    "segment long, ordinal long, doc_id long, phrase_id long, start long, end long"
)


def build_index(
    documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write one row per segment and term to a new directory, and return the stored index.

    Terms are runs of digits, lowercase letters and non-ASCII characters after lowercasing A-Z.
    Every row is indexed as a separate document, regardless of id. Null text has no terms.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            split_batches(batches, limit=segment_bytes), first_segment_id
        ):
            yield _index_segment(segment_id, batch)

    return write_parquet(
        select_id_and_text(documents)
        .withColumn("row_key", row_key())
        .mapInArrow(index_partition, _POSTINGS_SCHEMA),
        path,
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_id`, `row_key` and `n_words` for each indexed document, keyed by `segment` and `ordinal`."""
    boundaries = index.filter(F.col("documents").isNotNull())
    exploded = boundaries.select(
        "segment", F.posexplode("documents").alias("ordinal", "document")
    )
    return exploded.select("segment", F.col("ordinal").cast("long"), "document.*")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches of `phrases`, which must have a unique long `phrase_id` and an array of `terms`.

    A match has the terms in order, with at most `slop` intervening words in total. Each start position
    yields one row: `segment`, `ordinal`, `doc_id`, `phrase_id`, and the word offsets `start` and `end`
    (exclusive) of the shortest match from that position. A phrase without terms never matches.
    """
    phrase_terms = phrases.select(
        "phrase_id", F.posexplode("terms").alias("offset", "term")
    )
    required_terms = phrase_terms.select("term").union(
        index.sparkSession.range(1).select(F.lit(BOUNDARY))
    )
    postings = _filter_postings(index, required_terms)

    frequencies = (
        postings.filter(F.col("term") != BOUNDARY)
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"))
    )
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "term", "offset"))
    )
    plans = (
        lookup(phrase_terms, frequencies, "term")
        .groupBy("phrase_id")
        .agg(terms_by_frequency.alias("steps"))
    )
    # A term missing from the corpus has a null frequency and sorts first. Its phrase cannot match.
    plans = plans.filter(F.col("steps")[0].frequency.isNotNull())
    plans = materialize(
        plans.select("phrase_id", "steps", F.col("steps")[0].term.alias("term")),
        "phrase-plans",
    )

    routed_plans = lookup(
        _filter_postings(index, plans).select("segment", "term"), plans, "term", "inner"
    )
    routed_plans = routed_plans.select(
        F.col("segment").alias("visited"), "phrase_id", "steps"
    )

    def search_segment(segment_postings: pa.Table, segment_plans: pa.Table) -> pa.Table:
        return _Segment(segment_postings).search(segment_plans, slop)

    return (
        postings.groupBy("segment")
        .cogroup(routed_plans.groupBy("visited"))
        .applyInArrow(search_segment, _MATCHES_SCHEMA)
    )


def _filter_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the postings for the given terms.

    The join key is a hash because terms can be arbitrarily long. Extra postings from collisions are harmless.
    """
    hashes = broadcast_if_small(
        terms.select(F.xxhash64("term").alias("hash")).distinct()
    )
    return index.join(hashes, F.xxhash64("term") == F.col("hash"), "left_semi")


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], LETTER_OR_DIGIT)
    boundaries = words.bounds[:-1] + np.arange(len(batch))
    occurrences = words.ids.astype(np.int64) << 32
    occurrences += np.arange(len(words.ids)) + parent_indices(words.bounds) + 1
    occurrences.sort()
    positions = np.concatenate(
        [boundaries, occurrences], dtype=np.int32, casting="unsafe"
    )
    frequencies = np.concatenate([[len(batch)], np.bincount(words.ids)], dtype=np.int32)

    fields = {
        "doc_id": batch["doc_id"],
        "row_key": batch["row_key"],
        "n_words": np.diff(words.bounds),
    }
    doc_metadata = to_list_array(
        pa.record_batch(fields).to_struct_array(), np.array([0, len(batch)])
    )
    columns = {
        "segment": np.full(len(frequencies), segment_id),
        "term": pa.concat_arrays(
            [pa.array([BOUNDARY]), words.vocabulary.cast(pa.binary()).view(pa.string())]
        ),
        "frequency": frequencies,
        "positions": to_list_array(positions, lengths_to_offsets(frequencies)),
        "documents": pa.concat_arrays(
            [doc_metadata, pa.nulls(len(words.vocabulary), doc_metadata.type)]
        ),
    }
    return pa.record_batch(columns)


class _Segment:
    """A subset of one segment's postings, stored as a single sorted array of `term_id << 32 | position`."""

    def __init__(self, postings: pa.Table) -> None:
        self._number = postings["segment"][0].as_py()
        self._terms = combine_chunks(postings["term"])
        positions, self._bounds = flatten_list_array(postings["positions"])
        self._positions = positions.to_numpy()
        self._keys = np.append(
            parent_indices(self._bounds) << 32 | self._positions, np.iinfo(np.int64).max
        )
        boundary_id = self._terms.index(BOUNDARY).as_py()
        self._boundaries = self._positions[
            self._bounds[boundary_id] : self._bounds[boundary_id + 1]
        ]
        self._doc_ids = postings["documents"][boundary_id].values.field("doc_id")

    def search(self, plans: pa.Table, slop: int) -> pa.Table:
        """Find phrase matches in this segment. Each plan's `steps` lists its terms and offsets, rarest first."""
        steps, bounds = flatten_list_array(plans["steps"])
        term_ids = (
            pc.index_in(steps.field("term"), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        offsets = steps.field("offset").to_numpy()
        lengths = np.diff(bounds)
        lengths[parent_indices(bounds)[term_ids < 0]] = 0

        match_batches = [np.empty((3, 0), np.int64)]
        for length in np.unique(lengths[lengths > 0]):
            phrase_indices = np.flatnonzero(lengths == length)
            step_indices = bounds[phrase_indices, None] + np.arange(length)
            for batch in slice_by_size(
                np.diff(self._bounds)[term_ids[step_indices[:, 0]]] * (slop + 1),
                _CANDIDATES_PER_BATCH,
            ):
                rows, starts, ends = self._intersect(
                    term_ids[step_indices[batch]], offsets[step_indices[batch]], slop
                )
                match_batches.append(
                    np.stack([phrase_indices[batch][rows], starts, ends])
                )

        phrase_indices, starts, ends = np.hstack(match_batches)
        ordinals = np.searchsorted(self._boundaries, starts) - 1
        doc_starts = self._boundaries[ordinals] + 1
        matches = {
            "segment": np.full(len(starts), self._number),
            "ordinal": ordinals,
            "doc_id": self._doc_ids.take(ordinals),
            "phrase_id": combine_chunks(plans["phrase_id"]).take(phrase_indices),
            "start": starts - doc_starts,
            "end": ends - doc_starts,
        }
        in_same_document = np.searchsorted(self._boundaries, ends) - 1 == ordinals
        return pa.table(matches).filter(pa.array(in_same_document))

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, start and end of each match, given equal-length phrases, one per row."""
        counts = np.diff(self._bounds)[term_ids[:, 0]]
        rows = np.repeat(np.arange(len(term_ids)), counts)
        starts = (
            self._positions[concat_ranges(self._bounds[term_ids[:, 0]], counts)]
            - offsets[rows, 0]
        )
        candidates = np.unique(
            (rows << 32)[:, None] | np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        )
        rows = candidates >> 32
        starts = candidates & 0xFFFFFFFF

        for step in range(1, term_ids.shape[1]):
            expected_positions = starts + offsets[rows, step]
            within_slop = (
                self._next(term_ids[rows, step], expected_positions)
                <= expected_positions + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        ordered_term_ids = np.take_along_axis(term_ids, offsets.argsort(axis=1), axis=1)
        ends = starts
        for offset in range(term_ids.shape[1]):
            positions = self._next(ordered_term_ids[rows, offset], ends)
            is_match = positions <= starts + (offset + slop if offset else 0)
            rows = rows[is_match]
            starts = starts[is_match]
            ends = positions[is_match] + 1
        return rows, starts, ends

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment if there is none."""
        return self._keys[np.searchsorted(self._keys, term_ids << 32 | positions)] - (
            term_ids << 32
        )
