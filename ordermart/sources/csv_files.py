"""Read and write tables as CSV: UTF-8, a header row, quotes escaped by doubling, and only empty fields as null.

Spark's defaults would corrupt free text: they treat backslashes and NUL characters as escapes, end a
record at any line break and trim whitespace on write. The options here disable all of that.
"""

import posixpath
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermart.concurrency import run_concurrently
from ordermart.functions.timestamps import TIMESTAMP_FORMAT
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.sources.csv_records import read_records
from ordermart.sources.table_sets import LazyTables, NamedTables, Tables
from ordermart.sources.tables import CORE_TABLES, TEXT, Table, conform_schema

# Per-table overrides of the default `raw_<table>.csv` file name, relative to the export folder.
FileNames = Mapping[Table, str]

# Keeps exports small enough for tools that load an entire file at once.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

# `from_csv` treats U+FFFF as a record terminator, so it is escaped with U+FFFE during parsing.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. Without a schema, types are inferred in an extra pass.

    Records may end in LF or CRLF, and quoted line breaks are preserved. A header that does not match
    the schema, or a value that is invalid for its column's type, fails the read instead of producing nulls.
    """
    schema = (
        schema
        or spark.read.options(**_CSV_OPTIONS, multiLine=True, inferSchema=True)
        .csv(path)
        .schema
    )
    return conform_schema(
        _parse_records(read_records(spark, path, schema.names), schema), schema
    )


def write_csv_tables(
    spark: SparkSession,
    tables: NamedTables,
    folder: str,
    compression: str | None = None,
) -> None:
    """Write each table as CSV files with headers to `<folder>/<name>.csv`, which must not exist yet.

    `compression` is a Spark codec name, such as 'gzip'. `read_csv` infers it from the file extension.
    """

    def write_table(name: str) -> None:
        tables[name].write.options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        ).csv(csv_path(folder, name), compression=compression)

    run_concurrently(spark, write_table, tables)


def csv_path(folder: str, name: str) -> str:
    """Return the path of a table's CSV file or folder of CSV files."""
    return f"{folder}/{name}.csv"


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark treats `path` as a literal file or folder path.

    Raises `ValueError` for a name that Spark would skip as hidden, which would produce an empty table.
    """
    if posixpath.basename(path.rstrip("/")).startswith(("_", ".")):
        raise ValueError(
            f"Spark skips names that start with a dot or an underscore: {path}"
        )
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def raw_csv_path(folder: str, table: Table, files: FileNames | None = None) -> str:
    """Return the path of a table's raw CSV export."""
    return (
        posixpath.join(folder, files[table])
        if files and table in files
        else csv_path(folder, table.raw_name)
    )


def read_raw_csv(
    spark: SparkSession,
    folder: str,
    tables: Iterable[Table] = CORE_TABLES,
    files: FileNames | None = None,
) -> Tables:
    """Lazily read the raw CSV exports in `folder`."""
    return LazyTables(
        tables,
        lambda table: read_csv(
            spark, raw_csv_path(folder, table, files), table.raw_schema
        ),
    )


def read_clean_csv(
    spark: SparkSession, folder: str, tables: Iterable[Table] = CORE_TABLES
) -> Tables:
    """Lazily read the `<table>_clean.csv` exports in `folder`."""
    return LazyTables(
        tables,
        lambda table: read_csv(
            spark, csv_path(folder, table.clean_name), table.clean_schema
        ),
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    def unescape_field(field: StructField) -> Column:
        value = F.col("fields")[field.name]
        for character, escaped in (
            reversed(_ESCAPES.items()) if field.dataType == TEXT else ()
        ):
            value = F.replace(value, F.lit(escaped), F.lit(character))
        return value.alias(field.name)

    record = F.col("record")
    for character, escaped in _ESCAPES.items():
        record = F.replace(record, F.lit(character), F.lit(escaped))
    fields = F.from_csv(
        record, schema.toNullable().toDDL(), {**_CSV_OPTIONS, "mode": "FAILFAST"}
    )
    return records.select(with_optimizer_barrier({"fields": fields})).select(
        *map(unescape_field, schema)
    )
