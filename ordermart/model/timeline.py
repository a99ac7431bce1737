"""Year-to-date and prior-year calculations, driven by the calendar rather than the fact tables.

Date slicers and date groupings divide the calendar into periods, each keyed by its end date. A small
bridge table maps each day to the periods it contributes to, per date scope. Since slicers only
select periods, they never filter out the earlier days that a period is compared with.

Every table and array built here holds at most a few entries per calendar day.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import timedelta
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.model.calendar import Calendar
from ordermart.model.relationships import with_date_columns
from ordermart.model.slicers import Filters, apply_filters
from ordermart.operators.reshape import explode_to_rows

PERIOD_END = "period_end"


class DateScope(Enum):
    """The dates that a measure covers, relative to the reporting period."""

    SELECTED = "in_period"
    YEAR_TO_DATE = "adds_to_year_to_date"
    PRIOR_YEAR = "in_prior_period"
    PRIOR_YEAR_TO_DATE = "adds_to_prior_year_to_date"

    @property
    def accumulates(self) -> bool:
        """Whether a period also includes the earlier periods of its year."""
        return self in (DateScope.YEAR_TO_DATE, DateScope.PRIOR_YEAR_TO_DATE)


class Timeline:
    """The reporting periods defined by date slicers and date grouping columns.

    Undated facts map to a blank day, which slicers and groupings treat like any other. It has no
    year-to-date or prior-year values.
    """

    def __init__(
        self,
        spark: SparkSession,
        calendar: Calendar,
        by: Sequence[str],
        filters: Filters,
    ) -> None:
        self._calendar = calendar
        self._bridge = cache(self._build_bridge)
        # The day after the calendar ends is the sentinel for the blank day wherever null cannot be used.
        self._blank_day = calendar.end + timedelta(days=1)
        dates_df = replace(calendar, end=self._blank_day).days(spark)
        dates_df = with_date_columns(
            dates_df.select(calendar.date_key("date_key").alias("date_key")),
            {*by, *filters},
        )
        self._periods = (
            apply_filters(dates_df, filters)
            .groupBy(*by)
            .agg(
                F.max("date_key").alias(PERIOD_END),
                F.collect_list("date_key").alias("days"),
                F.bool_or(F.isnull("date_key")).alias("has_blank_day"),
            )
        )

    def assign(
        self,
        df: DataFrame,
        scopes: Collection[DateScope],
        off_timeline: Column | None = None,
    ) -> DataFrame:
        """Repeat each row for every period it contributes to, adding `PERIOD_END` and one flag per scope.

        A day counts toward the year to date of one period only, and `year_to_date_window` carries it forward,
        so no row is repeated more than once per scope. The plain equi-join lets Spark prune partitions of
        facts that are partitioned by day. Rows matching `off_timeline` pass through once, with a null period.
        """
        join_key = F.coalesce("date_key", F.lit(self._blank_day))
        bridge_df = F.broadcast(self._bridge(frozenset(scopes)))
        if off_timeline is None:
            return df.withColumn("date_key", join_key).join(bridge_df, "date_key")
        joined_df = df.withColumn("date_key", F.when(~off_timeline, join_key)).join(
            bridge_df, "date_key", "left"
        )
        return joined_df.filter(
            off_timeline | F.coalesce(*(scope.value for scope in scopes)).isNotNull()
        )

    def fill(self, totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fill in the missing periods for each group of `keys`, with null values in the added rows."""
        value_columns = [
            column for column in totals_df.columns if column not in (*keys, PERIOD_END)
        ]
        grouped_df = totals_df.groupBy(*keys).agg(
            F.collect_list(F.struct(PERIOD_END, *value_columns)).alias("known")
        )
        all_periods = self._periods.agg(F.collect_list(PERIOD_END)).scalar()
        existing_periods = F.col("known")[PERIOD_END]
        periods = F.concat(
            existing_periods, F.array_except(all_periods, existing_periods)
        )
        # arrays_zip pads the shorter array with nulls.
        filled_df = grouped_df.withColumn(PERIOD_END, periods).select(
            *keys, F.inline(F.arrays_zip(PERIOD_END, "known"))
        )
        return filled_df.select(
            *keys, PERIOD_END, *(f"known.{column}" for column in value_columns)
        )

    def _build_bridge(self, scopes: Collection[DateScope]) -> DataFrame:
        periods_df = self._periods.withColumn(
            "prior_days", _shift_to_prior_year(F.col("days"))
        )
        with_blank_day = F.array_append("days", self._blank_day)
        days_by_scope = {
            DateScope.SELECTED: F.when(
                F.col("has_blank_day"), with_blank_day
            ).otherwise(F.col("days")),
            DateScope.YEAR_TO_DATE: _days_since_previous_period(F.col(PERIOD_END)),
            DateScope.PRIOR_YEAR: F.col("prior_days"),
            DateScope.PRIOR_YEAR_TO_DATE: _days_since_previous_period(
                F.array_max("prior_days")
            ),
        }
        scope_columns = {
            scope.value: days
            for scope, days in days_by_scope.items()
            if scope in scopes
        }
        return (
            periods_df.withColumns(scope_columns)
            .select(
                PERIOD_END,
                explode_to_rows(
                    {"role": F.lit(scope), "days": F.col(scope)}
                    for scope in scope_columns
                ),
            )
            .select(PERIOD_END, "role", F.explode("days").alias("date_key"))
            .filter(F.col("date_key") >= self._calendar.start)
            .groupBy("date_key", PERIOD_END)
            .agg(
                *(
                    F.bool_or(F.col("role") == scope).alias(scope)
                    for scope in scope_columns
                )
            )
        )


def year_to_date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each group's periods, from the start of the year through the current period."""
    return Window.partitionBy(*keys, F.year(PERIOD_END)).orderBy(PERIOD_END)


def add_period_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the date `columns`, derived from each row's period end date."""
    return with_date_columns(df.withColumnRenamed(PERIOD_END, "date_key"), columns)


def _shift_to_prior_year(days: Column) -> Column:
    """Shift an array of dates back one year.

    A 29 February has no counterpart in the following year. It is assigned to the period that contains
    28 February and an adjacent day, so that whole months match, while a single day matches a single day.
    """

    def spans_end_of_february(day: Column) -> Column:
        adjacent_days = F.array(F.date_sub(day, 1), F.date_add(day, 1))
        return (
            (F.month(day) == 2)
            & (F.dayofmonth(day) == 28)
            & F.arrays_overlap(days, adjacent_days)
        )

    return F.array_union(
        F.transform(days, lambda day: F.add_months(day, -12)),
        F.transform(
            F.filter(days, spans_end_of_february),
            lambda day: F.last_day(F.add_months(day, -12)),
        ),
    )


def _days_since_previous_period(end_date: Column) -> Column:
    """Return the dates after the previous period's `end_date`, or from 1 January, through this period's."""
    previous_end = F.lag(end_date).over(
        Window.partitionBy(F.year(PERIOD_END)).orderBy(PERIOD_END)
    )
    exclusive_start = F.coalesce(previous_end, F.date_sub(F.trunc(end_date, "year"), 1))
    return F.array_remove(F.sequence(exclusive_start, end_date), exclusive_start)
