"""Table collections passed between readers, operators and jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ordermart.concurrency import run_concurrently
from ordermart.sources.tables import Table

Key = TypeVar("Key")

Tables = Mapping[Table, DataFrame]
NamedTables = Mapping[str, DataFrame]


class LazyTables(Mapping[Key, DataFrame]):
    """A mapping that loads each table on first access, so a job only lists files for the tables it reads."""

    def __init__(
        self, keys: Iterable[Key], open_table: Callable[[Key], DataFrame]
    ) -> None:
        self._keys = tuple(keys)
        self._open_table = cache(open_table)

    def __getitem__(self, key: Key) -> DataFrame:
        if key not in self:
            raise KeyError(key)
        return self._open_table(key)

    def __contains__(self, key: object) -> bool:
        return key in self._keys

    def __iter__(self) -> Iterator[Key]:
        return iter(self._keys)

    def __len__(self) -> int:
        return len(self._keys)


def load_tables_in_parallel(spark: SparkSession, tables: Tables) -> Tables:
    """Load all tables concurrently. Useful for CSV sources, whose files are validated on load."""
    return dict(
        zip(
            tables,
            run_concurrently(spark, lambda table: tables[table], tables),
            strict=True,
        )
    )


def key_by_raw_name(tables: Tables) -> NamedTables:
    """Return the tables keyed by raw name, such as 'raw_orders'."""
    return {table.raw_name: df for table, df in tables.items()}


def key_by_clean_name(tables: Tables) -> NamedTables:
    """Return the tables keyed by clean name, such as 'orders_clean'."""
    return {table.clean_name: df for table, df in tables.items()}
