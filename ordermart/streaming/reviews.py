"""Streaming job that flags review ids shared by multiple rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.streaming.job import StreamJob

# Surrogate key that distinguishes duplicate rows. Assigned by the source and stable across replays.
ROW_ID = "row_id"

_REVIEW_COLUMNS = (ROW_ID, "review_id", "order_id", "review_score")
_FLAG_COLUMN = "shared_review_id_flag"


def start_shared_review_flags_stream(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain a table of all review rows, flagging those whose review id appears more than once.

    Every row after the first for an id is flagged on arrival. Only the first row can need updating, so
    the state holds just that row and a count, and no micro-batch has to read the output table.
    """
    flagged_rows = reviews.select(*_REVIEW_COLUMNS, F.lit(True).alias(_FLAG_COLUMN))
    # In a stream, `current_timestamp` is the micro-batch start time, which is checkpointed for replays.
    first_rows = (
        reviews.withColumn("arrival", F.struct(F.current_timestamp(), ROW_ID))
        .groupBy("review_id")
        .agg(
            F.min_by(F.struct(*_REVIEW_COLUMNS), "arrival").alias("row"),
            (F.count("*") > 1).alias(_FLAG_COLUMN),
        )
        .select("row.*", _FLAG_COLUMN)
    )
    job = StreamJob(reviews.sparkSession, folder, [ROW_ID], interval)
    return job.maintain(
        flagged_rows.unionByName(first_rows), settle=_deduplicate_review_flags
    )


def _deduplicate_review_flags(batch: DataFrame) -> DataFrame:
    """Deduplicate each id's first row, which appears twice in its own batch, keeping the count-based flag."""
    return batch.groupBy(*_REVIEW_COLUMNS).agg(
        F.bool_and(_FLAG_COLUMN).alias(_FLAG_COLUMN)
    )
