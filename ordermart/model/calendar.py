"""The reporting calendar and its date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

# Looking up a name is several times faster than formatting the date.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_SATURDAY = 5


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by reports. Facts outside it are treated as undated."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before it starts on {self.start}."
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, text: str) -> "Calendar":
        """Parse a date range such as '2016-01-01/2018-12-31', as produced by `str`."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> "Calendar":
        """Create a calendar of full years from `start_year` to `end_year`, inclusive."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    @classmethod
    def covering(cls, orders_df: DataFrame) -> "Calendar":
        """Return a calendar of full years spanning all purchases, or the default calendar if there are none."""
        year = F.year("order_purchase_timestamp")
        start_year, end_year = (
            orders_df.select(year.alias("year"))
            .agg(F.min("year"), F.max("year"))
            .first()
        )
        return (
            DEFAULT_CALENDAR
            if start_year is None
            else cls.of_years(start_year, end_year)
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with a single `date_key` column."""
        offsets_df = spark.range((self.end - self.start).days + 1, numPartitions=1)
        return offsets_df.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias("date_key")
        )

    def contains(self, date_column: ColumnOrName) -> Column:
        """Return whether the date falls within the calendar."""
        return as_column(date_column).between(self.start, self.end)

    def date_key(self, date_column: ColumnOrName) -> Column:
        """Return the date if it falls within the calendar, otherwise null."""
        return F.when(self.contains(date_column), as_column(date_column))


DEFAULT_CALENDAR = Calendar.of_years(2016, 2018)


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    return with_date_attributes(calendar.days(spark))


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add the date dimension columns. They are derived from `date_key`, so fact tables need no join."""
    return df.selectExpr(
        "*",
        "year(date_key) AS year",
        "month(date_key) AS month",
        f"split_part('{_MONTHS}', ' ', month(date_key)) AS month_name",
        "day(date_key) AS day",
        "quarter(date_key) AS quarter",
        f"split_part('{_WEEKDAYS}', ' ', weekday(date_key) + 1) AS weekday_name",
        f"int(weekday(date_key) >= {_SATURDAY}) AS is_weekend",
    )
