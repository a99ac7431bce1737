"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.reshape import union_all
from ordermart.session import FORCE_SKEW_JOIN_KEY

MAX_BROADCAST_KEYS = 500_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe, many-to-one join of `rows` to `lookup_df`.

    `on` either names join keys shared by both sides, which appear once in the output, or maps key columns
    of `rows` to differently named columns of `lookup_df`, in which case both sets are kept.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE) splits a
    skewed partition across tasks, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A null-safe comparison ensures both, because Spark
    partitions the join on key expressions that no adjacent aggregate shares.
    """
    if isinstance(on, Mapping):
        return rows.join(
            lookup_df,
            [
                F.col(left_key).eqNullSafe(F.col(right_key))
                for left_key, right_key in on.items()
            ],
            how,
        )
    aliases = {key: f"_entry_{key}" for key in ([on] if isinstance(on, str) else on)}
    return lookup(rows, lookup_df.withColumnsRenamed(aliases), aliases, how).drop(
        *aliases.values()
    )


def inner_lookup_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Perform an inner `lookup` on a non-null key, so that a later distinct key count needs no extra shuffle.

    This requires a plain equi-join, which is safe only if the session forces skew join optimization even when
    the next operator relies on the join's partitioning. Other sessions fall back to a regular `lookup`.
    """
    if rows.sparkSession.conf.get(FORCE_SKEW_JOIN_KEY) == "true":
        return rows.join(lookup_df, key)
    return lookup(rows, lookup_df, key, "inner")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a table of short keys, and mark it for broadcast if it has at most `MAX_BROADCAST_KEYS` rows.

    This avoids shuffling the other side of the join, which AQE would start doing before it
    knows the size. Larger key sets use a shuffle join.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `stored_df` whose `key` occurs in `batch_df`, without shuffling them if the batch is small.

    A left join from the batch cannot do this on its own, as Spark never broadcasts the preserved side.
    """
    return lookup(
        stored_df, broadcast_if_small(batch_df.select(key).distinct()), key, "left_semi"
    )


def with_totals(rows: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")


def merge_aggregates(agg_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge aggregates with one row per key in a single shuffle. Equivalent to a null-safe full outer join."""
    if len(agg_dfs) == 1:
        return agg_dfs[0]
    union_df = union_all(agg_dfs)
    agg_exprs = (
        F.max(column).alias(column) for column in union_df.columns if column not in keys
    )
    return union_df.groupBy(*keys).agg(*agg_exprs)


def lookup_with_match_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Perform a left `lookup` and add `flag_column`: true if the row has a match, otherwise false."""
    return lookup(rows, lookup_df.withColumn(flag_column, F.lit(True)), key).fillna(
        {flag_column: False}
    )
