"""Shared helpers for selecting document columns, computing row keys and filtering out rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import broadcast_if_small


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Hash `doc_id` and `text`. Used with `doc_id` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def exclude_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` with `rejected` on `doc_id` and `row_key`, preserving all document columns."""
    rejected_keys = broadcast_if_small(
        rejected.select(F.struct("doc_id", "row_key").alias("key")).distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key")
    )
    keyed = documents.select(join_key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(rejected_keys, "key", "left_anti").select("document.*")
