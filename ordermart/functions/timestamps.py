"""Timezone-naive timestamp helpers. The exports have no time zone, so the session time zone is never used."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-[01]\d-[0-3]\d [0-2]\d:[0-5]\d:[0-5]\d\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse text that strictly matches `TIMESTAMP_FORMAT`, returning null for anything else.

    A cast alone would accept a bare date or year. The regex enforces the format, and the cast then
    rejects invalid dates and hours.
    """
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`. Unlike `timestampdiff`, subtraction ignores daylight saving."""
    return (as_column(end) - as_column(start)).cast("long")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour days from `start` to `end`, rounded down (-5 hours gives -1)."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, flooring fractional seconds. Inverse of `to_epoch_seconds`."""
    return _epoch() + F.expr("INTERVAL 1 SECOND") * F.floor(seconds).cast("long")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
