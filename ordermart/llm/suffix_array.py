"""Build a distributed suffix array by prefix doubling and use it to find repeated substrings.

The sequence is a table of `position` and `symbol`, and a suffix ends at the first missing position.
Pass k ranks the suffixes by their first 2 ** k symbols, using the ranks of the two halves (Manber and
Myers, 1993). Suffixes whose order is resolved are discarded (Dementiev et al., 2008), so later passes
process fewer rows. The number of passes is logarithmic in the length of the longest repeat.

Suffixes of equal rank are adjacent in the suffix array and form a longest-common-prefix (LCP) interval.
An interval is identified by its depth and its earliest suffix, which is the first occurrence of that
prefix. Intervals are only aggregated with count and min, so none has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.operators.reshape import union_all
from ordermart.sources.scratch import Materializer


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array stored as one DataFrame per pass, holding the suffixes ranked in that pass.

    Each row has `position`, the `ranks` from all passes so far, and `first`: the earliest suffix with
    the same first 2 ** k symbols, or null if the suffix is resolved because it is shorter or unique.
    """

    passes: list[DataFrame]
    store: Materializer

    @classmethod
    def build(cls, sequence_df: DataFrame, store: Materializer) -> "SuffixArray":
        """Build a suffix array from rows of `position`, a long `symbol`, and that symbol's `first` position."""
        passes = [
            store(
                sequence_df.select(
                    "position", F.array("symbol").alias("ranks"), "first"
                )
            )
        ]
        while not _tied_suffixes(passes[-1]).isEmpty():
            passes.append(store(_prefix_doubling_step(passes, store)))
        return cls(passes, store)

    def suffixes(self) -> DataFrame:
        """Return `position` and `ranks` for every suffix. Sorting the positions by `ranks` gives the suffix array."""
        return _resolved_suffixes(self.passes).select("position", "ranks")

    def longest_repeats(self) -> DataFrame:
        """Return the `length` of the longest earlier match for each `position` whose symbol occurred before.

        `source` is the match's first occurrence. The match is the deepest LCP interval in which the suffix is not
        the earliest. The passes give the highest bit of its depth, and the other bits are resolved from high to low.
        """
        matches_df = union_all(
            ranked_df.filter(F.col("first") < F.col("position")).select(
                "position", F.lit(level).alias("level"), "first"
            )
            for level, ranked_df in enumerate(self.passes)
        )
        # A longer prefix cannot first occur before a shorter one, so both maxima are from the same pass.
        longest_df = matches_df.groupBy("position").agg(
            F.max("level").alias("level"), F.max("first").alias("source")
        )
        longest_df = self.store(
            longest_df.withColumn("length", F.expr("shiftleft(1L, level)"))
        )

        def get_matches_at_level(level: int) -> DataFrame:
            return longest_df.filter(F.col("level") == level).drop("level")

        max_level = max(len(self.passes) - 2, 0)
        repeats_df = get_matches_at_level(max_level)
        for level in reversed(range(max_level)):
            repeats_df = self.store(self._deepened(repeats_df, level)).unionByName(
                get_matches_at_level(level)
            )
        return repeats_df

    def _deepened(self, repeats_df: DataFrame, level: int) -> DataFrame:
        """Split intervals by the next 2 ** level symbols, extending matches for all but each subinterval's earliest suffix."""
        sources_df = repeats_df.select(
            F.col("source").alias("position"), "source", "length"
        ).distinct()
        members_df = repeats_df.unionByName(sources_df).withColumn(
            "next", F.col("position") + F.col("length")
        )
        blocks_df = _tied_suffixes(self.passes[level]).select(
            F.col("position").alias("next"), F.col("first").alias("block")
        )
        members_df = self.store(members_df.join(blocks_df, "next", "left"))

        subinterval_keys = ["source", "length", "block"]
        earliest_df = (
            members_df.filter(F.col("block").isNotNull())
            .groupBy(*subinterval_keys)
            .agg(F.min("position").alias("earliest"))
        )
        can_extend = F.col("earliest") < F.col("position")
        return lookup(
            members_df.filter(F.col("position") != F.col("source")),
            earliest_df,
            subinterval_keys,
        ).select(
            "position",
            F.when(can_extend, F.col("earliest"))
            .otherwise(F.col("source"))
            .alias("source"),
            (F.col("length") + F.when(can_extend, 1 << level).otherwise(0)).alias(
                "length"
            ),
        )


def _prefix_doubling_step(passes: list[DataFrame], store: Materializer) -> DataFrame:
    """Rank tied suffixes by their latest rank, then by all ranks of the suffix halfway into the doubled prefix."""
    half_length = 1 << (len(passes) - 1)
    suffixes_df = union_all([_resolved_suffixes(passes), _tied_suffixes(passes[-1])])
    second_halves_df = suffixes_df.select(
        (F.col("position") - half_length).alias("position"),
        F.col("ranks").alias("second"),
        F.col("first").isNotNull().alias("second_tied"),
    )
    paired_df = (
        _tied_suffixes(passes[-1])
        .drop("first")
        .join(second_halves_df, "position", "left")
    )
    paired_df = store(paired_df).withColumn(
        "pair",
        F.struct(F.element_at("ranks", -1).alias("own"), "second", "second_tied"),
    )

    still_tied = (F.count("*") > 1) & F.col("pair.second_tied")
    distinct_pairs_df = paired_df.groupBy("pair").agg(
        F.when(still_tied, F.min("position")).alias("first")
    )
    ranked_df = distinct_pairs_df.orderBy("pair").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    updated_ranks = F.array_append("ranks", F.col("rank")).alias("ranks")
    return lookup(paired_df, ranked_df, "pair", "inner").select(
        "position", updated_ranks, "first"
    )


def _tied_suffixes(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.filter(F.col("first").isNotNull())


def _resolved_suffixes(passes: list[DataFrame]) -> DataFrame:
    return union_all(passes).filter(F.col("first").isNull())
