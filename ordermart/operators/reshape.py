"""Reshape results from multiple tables, columns or checks into a single long-format DataFrame."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermart.functions.columns import ColumnOrName, alias_columns
from ordermart.sources.table_sets import NamedTables


def get_columns_by_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is an instance of `dtype`."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtype)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, tables: NamedTables) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each table's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def explode_to_rows(row_exprs: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each input row into one row per mapping of named expressions."""
    return F.inline(_struct_array(row_exprs))


def with_optimizer_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap named expressions for a `select` so that downstream filters and lambdas do not recompute them.

    The optimizer inlines projected expressions wherever they are used, but does not inline generators.
    """
    return explode_to_rows([columns])


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of named aggregates, all computed in a single pass over `df`."""
    return df.agg(_struct_array(row_exprs).alias("rows")).select(F.inline("rows"))


def get_top_n_rows(
    df: DataFrame, order_by: Iterable[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows sorted by `order_by`, prepending a 1-based `position` column.

    Each task keeps only its local top rows, and at most `count` rows reach the unpartitioned window.
    """
    order_by = list(order_by)
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(position.alias("position"), "*")


@dataclass(frozen=True)
class StackedColumns:
    """Columns unpivoted into non-null `(series, value)` rows, where `series` indexes the source column."""

    values: DataFrame
    names: list[tuple[str, str]]

    @classmethod
    def of(
        cls,
        tables: NamedTables,
        dtype: type[DataType],
        cast: Callable[[str], Column] = F.col,
    ) -> "StackedColumns":
        """Unpivot the `dtype` columns of every table. `cast` converts them to a common type."""
        names, dfs = [], []
        for table_name, df in tables.items():
            if columns := get_columns_by_type(df, dtype):
                indexed = enumerate(columns, start=len(names))
                unpivot = explode_to_rows(
                    {"series": F.lit(series), "value": F.col(name)}
                    for series, name in indexed
                )
                dfs.append(
                    df.select(*(cast(name).alias(name) for name in columns)).select(
                        unpivot
                    )
                )
                names += [(table_name, name) for name in columns]
        if not dfs:
            raise ValueError(
                f"None of the tables {list(tables)} has a column of the wanted type."
            )
        return cls(union_all(dfs).filter(F.col("value").isNotNull()), names)

    def label(self, summary: DataFrame, counts: Iterable[str]) -> DataFrame:
        """Replace `series` with table and column names. Empty columns get zero `counts` and null statistics."""
        labels = explode_to_rows(
            {
                "series": F.lit(series),
                "table_name": F.lit(table),
                "column_name": F.lit(column),
            }
            for series, (table, column) in enumerate(self.names)
        )
        labels_df = summary.sparkSession.range(1, numPartitions=1).select(labels)
        return (
            labels_df.join(summary, "series", "left")
            .drop("series")
            .fillna(0, subset=list(counts))
        )


def _struct_array(row_exprs: Iterable[Mapping[str, Column]]) -> Column:
    return F.array(*(F.struct(*alias_columns(exprs)) for exprs in row_exprs))
