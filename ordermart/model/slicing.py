"""Evaluate measures grouped by model columns and filtered by slicers.

Fact tables are never joined at row level, and each is scanned as few times as possible. Lines and payments
are pre-aggregated to order grain unless the query needs a finer grain. A measure that overrides a
slicer is a conditional aggregate in the same pass as the others. One that overrides a grouping column is
aggregated from a second copy of each row, and its result is then repeated for each value of that column.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import alias_columns
from ordermart.model.facts import (
    can_aggregate_by_order,
    get_fact_rows,
    has_fact_rows,
    orders_with_totals,
)
from ordermart.model.measures import MEASURES, Aggregate, row_count
from ordermart.model.relationships import (
    DATE_COLUMNS,
    FACTS,
    filter_applies_to,
    get_column_table,
)
from ordermart.model.slicers import Filters, build_filter_condition
from ordermart.model.star import FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS, StarSchema
from ordermart.model.timeline import (
    PERIOD_END,
    DateScope,
    Timeline,
    add_period_columns,
    year_to_date_window,
)
from ordermart.operators.joins import lookup, merge_aggregates, with_totals
from ordermart.operators.reshape import explode_to_rows

PERSON_KEY = "customer_unique_id"

# These columns have low cardinality regardless of fact size, so one window can span all their values.
_LOW_CARDINALITY_COLUMNS = {
    *DATE_COLUMNS,
    "order_status",
    "extreme_delivery_delay_flag",
}

# Identifies a row's grouping set when there are several. The finest grain has ID 0.
_GROUPING = "_grouping"


def slice_measures(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Return the `by` columns followed by `measures`, computed over the facts that match `filters`.

    There is one row for each combination of `by` that occurs, nulls included, and exactly one row if
    `by` is empty. If a column does not apply to a measure's fact table, the measure is the same for
    every value of that column. With a year-to-date or prior-year measure, every group gets a row for every
    selected period, since those measures can have a value in a period without sales.
    """
    filters = filters or {}
    _check_names(measures, by, filters)
    aggregates = dict.fromkeys(
        aggregate for name in measures for aggregate in MEASURES[name].aggregates
    )
    aliases = {
        aggregate: f"_aggregate_{index}" for index, aggregate in enumerate(aggregates)
    }
    totals_df = _SliceQuery(star, tuple(by), filters, aliases).totals()
    agg_columns = {aggregate: F.col(alias) for aggregate, alias in aliases.items()}
    return totals_df.select(
        *by, *(MEASURES[name].column(agg_columns).alias(name) for name in measures)
    )


def _check_names(measures: Sequence[str], by: Sequence[str], filters: Filters) -> None:
    if not measures:
        raise ValueError("Name at least one measure.")
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(
            f"Unknown measures {unknown}. Choose from: {', '.join(MEASURES)}."
        )
    for column in (*by, *filters):
        get_column_table(column)
    names = [*by, *measures]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"The result would have the columns {duplicates} twice.")


@dataclass(frozen=True)
class _AggregateTerm:
    """An aggregate in a query, with the grouping and filter columns that apply to it."""

    alias: str
    aggregate: Aggregate
    by: tuple[str, ...]
    filtered: tuple[str, ...]
    on_timeline: bool

    @property
    def carried(self) -> list[str]:
        """The model columns that must be retained until aggregation."""
        return _unique(
            [
                *self.by,
                *["date_key"] * self.on_timeline,
                *[PERSON_KEY] * self.aggregate.per_person,
            ]
        )

    @property
    def columns(self) -> list[str]:
        """All model columns that this term reads."""
        return [*self.carried, *self.filtered, *self.aggregate.needs]


class _SliceQuery:
    """A query defined by aliased aggregates, grouping columns and slicer filters."""

    def __init__(
        self,
        star: StarSchema,
        by: tuple[str, ...],
        filters: Filters,
        aliases: dict[Aggregate, str],
    ) -> None:
        self._star = star
        self._by = by
        self._filters = filters
        self._aliases = aliases
        self._timeline = None
        if any(aggregate.dates != DateScope.SELECTED for aggregate in aliases):
            self._timeline = Timeline(
                star.spark,
                star.calendar,
                by=[column for column in by if column in DATE_COLUMNS],
                filters={
                    column: slicer
                    for column, slicer in filters.items()
                    if column in DATE_COLUMNS
                },
            )

    def totals(self) -> DataFrame:
        """Return the grouping columns and one column per aggregate."""
        terms = [
            self._term(aggregate, alias) for aggregate, alias in self._aliases.items()
        ]
        # Derive the groups from a measure that supports all grouping columns, or else a fact table that does.
        candidates = [*terms, *(self._term(row_count(fact)) for fact in FACTS)]
        if finest_term := next(
            (term for term in candidates if term.by == self._by), None
        ):
            base_terms = _unique(
                [
                    finest_term,
                    *(
                        term
                        for term in terms
                        if set(self._by) - set(term.by) <= _LOW_CARDINALITY_COLUMNS
                    ),
                ]
            )
            totals_df = self._evaluate(base_terms)
        else:
            base_terms, totals_df = [], self._groups_across_facts()
        for by, coarser_terms in _group_terms(
            (term for term in terms if term not in base_terms), lambda term: term.by
        ).items():
            subtotals_df = self._evaluate(coarser_terms)
            totals_df = (
                lookup(totals_df, subtotals_df, self._keys(by))
                if by
                else with_totals(totals_df, subtotals_df)
            )
        return (
            add_period_columns(totals_df, self._by)
            if PERIOD_END in self._keys(self._by)
            else totals_df
        )

    def _term(self, aggregate: Aggregate, alias: str = "_rows") -> _AggregateTerm:
        def is_applicable(column: str) -> bool:
            return (
                filter_applies_to(column, aggregate.fact)
                and column not in aggregate.ignores
            )

        on_timeline = self._timeline is not None and is_applicable("date_key")
        # On the timeline, date slicers filter periods rather than fact rows.
        filter_columns = [
            column
            for column in self._filters
            if not (on_timeline and column in DATE_COLUMNS)
        ]
        return _AggregateTerm(
            alias,
            aggregate,
            tuple(filter(is_applicable, self._by)),
            tuple(filter(is_applicable, filter_columns)),
            on_timeline,
        )

    def _keys(self, by: Sequence[str]) -> list[str]:
        """Return the grouping keys. On the timeline, `PERIOD_END` replaces all date columns."""
        return _unique(
            PERIOD_END if self._timeline and column in DATE_COLUMNS else column
            for column in by
        )

    def _evaluate(self, terms: Sequence[_AggregateTerm]) -> DataFrame:
        """Evaluate `terms` at the first term's grain. The others may omit only low-cardinality grouping columns."""
        terms_by_grouping = _group_terms(terms, lambda term: term.by)
        grouping_sets = list(terms_by_grouping)
        keys = [*[_GROUPING] * (len(grouping_sets) > 1), *self._keys(grouping_sets[0])]
        agg_dfs = [
            self._aggregate(self._values(pass_terms, grouping_sets), pass_terms, keys)
            for pass_terms in self._passes(terms)
        ]
        totals_df = self._over_time(merge_aggregates(agg_dfs, keys), terms, keys)
        for by in grouping_sets[1:]:
            group_window = Window.partitionBy(*self._keys(by))
            totals_df = totals_df.withColumns(
                {
                    term.alias: F.max(term.alias).over(group_window)
                    for term in terms_by_grouping[by]
                }
            )
        return (
            totals_df.filter(F.col(_GROUPING) == 0).drop(_GROUPING)
            if _GROUPING in keys
            else totals_df
        )

    def _passes(
        self, terms: Sequence[_AggregateTerm]
    ) -> Iterable[list[_AggregateTerm]]:
        """Group terms that can share a scan. A term that reads no model column needs no join to orders."""

        def needs_fact_scan(term: _AggregateTerm) -> bool:
            return not term.columns or not can_aggregate_by_order(
                self._star, term.columns
            )

        standalone_facts = {
            term.aggregate.fact for term in terms if needs_fact_scan(term)
        }
        sources = {
            fact: fact if fact in standalone_facts else FACT_ORDERS for fact in FACTS
        }
        return _group_terms(terms, lambda term: sources[term.aggregate.fact]).values()

    def _rows(
        self, terms: Sequence[_AggregateTerm]
    ) -> tuple[DataFrame, dict[_AggregateTerm, Column]]:
        """Return the source rows of a pass with shared filters applied, and each term's remaining predicate."""
        facts = {term.aggregate.fact for term in terms}
        columns = {column for term in terms for column in term.columns}
        shared_filters = {
            name: self._filters[name]
            for name in self._filters
            if all(name in term.filtered for term in terms)
        }
        predicates = {
            term: build_filter_condition(
                {
                    name: self._filters[name]
                    for name in term.filtered
                    if name not in shared_filters
                }
            )
            for term in terms
        }
        if len(facts) == 1:
            return (
                get_fact_rows(self._star, *facts, columns, shared_filters),
                predicates,
            )
        predicates = {
            term: has_fact_rows(term.aggregate.fact) & predicate
            for term, predicate in predicates.items()
        }
        return (
            orders_with_totals(self._star, facts, columns, shared_filters),
            predicates,
        )

    def _values(
        self, terms: Sequence[_AggregateTerm], grouping_sets: Sequence[tuple[str, ...]]
    ) -> DataFrame:
        """Build the aggregation input, with one copy of each row per grouping that the terms use."""
        source_df, predicates = self._rows(terms)
        retained_columns = _unique(column for term in terms for column in term.carried)

        def build_projection(
            grouping_terms: Sequence[_AggregateTerm],
        ) -> dict[str, Column]:
            by = grouping_terms[0].by
            on_timeline = grouping_terms[0].on_timeline
            group_columns = [*by, *["date_key"] * on_timeline]
            return {
                _GROUPING: F.lit(grouping_sets.index(by)),
                "_off_timeline": F.lit(not on_timeline),
                "_counts": reduce(or_, (predicates[term] for term in grouping_terms)),
                **(
                    {"_person": F.col(PERSON_KEY)}
                    if PERSON_KEY in retained_columns
                    else {}
                ),
                **{
                    column: F.when(F.lit(column in group_columns), F.col(column))
                    for column in retained_columns
                },
                **{
                    term.alias: F.when(
                        predicates[term] & (term in grouping_terms),
                        term.aggregate.value(),
                    )
                    for term in terms
                },
            }

        projections = list(
            map(
                build_projection,
                _group_terms(terms, lambda term: (term.by, term.on_timeline)).values(),
            )
        )
        return source_df.select(
            [explode_to_rows(projections)]
            if len(projections) > 1
            else alias_columns(*projections)
        ).filter("_counts")

    def _aggregate(
        self, df: DataFrame, terms: Sequence[_AggregateTerm], keys: Sequence[str]
    ) -> DataFrame:
        agg_exprs = {
            term.alias: term.aggregate.function(F.col(term.alias)) for term in terms
        }
        if all(
            term.on_timeline
            and term.aggregate.is_additive
            and set(term.by) <= _LOW_CARDINALITY_COLUMNS
            for term in terms
        ):
            # Pre-aggregate by day so the period join fans out a few daily sums instead of every row.
            df = df.groupBy(
                "date_key", *(key for key in keys if key in df.columns)
            ).agg(*alias_columns(agg_exprs))
            agg_exprs = {
                term.alias: term.aggregate.added_up(term.alias) for term in terms
            }
        if timeline_terms := [term for term in terms if term.on_timeline]:
            off_timeline = (
                F.col("_off_timeline") if len(timeline_terms) < len(terms) else None
            )
            df = self._timeline.assign(
                df, {term.aggregate.dates for term in timeline_terms}, off_timeline
            ).withColumns(
                {
                    term.alias: F.when(
                        F.col(term.aggregate.dates.value), F.col(term.alias)
                    )
                    for term in timeline_terms
                }
            )
        keys = [key for key in keys if key in df.columns]
        if per_person_counts := {
            term.alias: F.count(term.alias)
            for term in terms
            if term.aggregate.per_person
        }:
            df = df.groupBy(*keys, "_person").agg(
                *alias_columns(agg_exprs | per_person_counts)
            )
            agg_exprs |= {
                term.alias: term.aggregate.added_up(term.alias)
                for term in terms
                if term.alias not in per_person_counts
            }
        return df.groupBy(*keys).agg(*alias_columns(agg_exprs))

    def _over_time(
        self, totals_df: DataFrame, terms: Sequence[_AggregateTerm], keys: Sequence[str]
    ) -> DataFrame:
        if PERIOD_END not in keys:
            return totals_df
        group_keys = [key for key in keys if key != PERIOD_END]
        cumulative_terms = (term for term in terms if term.aggregate.dates.accumulates)
        running_totals = {
            term.alias: term.aggregate.added_up(
                term.alias, year_to_date_window(group_keys)
            )
            for term in cumulative_terms
        }
        return self._timeline.fill(totals_df, group_keys).withColumns(running_totals)

    def _groups_across_facts(self) -> DataFrame:
        """Return the combinations of line columns and order or payment columns that occur on the same order.

        Both sides are deduplicated before the join, so one order yields no more rows than the result has.
        """
        line_term, order_term, payment_term = (
            self._term(row_count(fact))
            for fact in (FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS)
        )
        other_term, order_key = (
            (order_term, "order_id")
            if order_term.by == payment_term.by
            else (payment_term, "payment_order_id")
        )
        other_columns = [
            column for column in other_term.by if column not in line_term.by
        ]
        lines_df = self._rows([line_term])[0].select(
            F.col("line_order_id").alias("_order"), *line_term.carried
        )
        other_df = self._rows([other_term])[0].select(
            F.col(order_key).alias("_order"), *other_columns
        )
        joined_df = lookup(lines_df.distinct(), other_df.distinct(), "_order", "inner")
        keys = self._keys(self._by)
        groups_df = self._aggregate(
            joined_df.withColumn(line_term.alias, F.lit(True)), [line_term], keys
        )
        return self._over_time(groups_df, [line_term], keys)


def _group_terms(
    terms: Iterable[_AggregateTerm], key: Callable[[_AggregateTerm], Hashable]
) -> dict[Hashable, list[_AggregateTerm]]:
    groups = defaultdict(list)
    for term in terms:
        groups[key(term)].append(term)
    return groups


def _unique(items: Iterable) -> list:
    return list(dict.fromkeys(items))
