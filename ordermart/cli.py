"""Marketplace analytics on Spark: refresh the warehouse, publish the dashboard, and run queries."""

import argparse
import logging
import os
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ordermart.jobs.audit import AUDITED_TABLES, audit_tables
from ordermart.jobs.guards import DataCheckError
from ordermart.jobs.ingest import ingest_csv
from ordermart.jobs.load_exports import load_exports
from ordermart.jobs.order_history import OrderHistory
from ordermart.jobs.order_updates import OrderStore
from ordermart.jobs.publish_dashboard import dashboard_inventory, publish_dashboard
from ordermart.jobs.publish_star import create_session_views
from ordermart.jobs.refresh import read_refreshed_star, refresh, yearly_headlines
from ordermart.jobs.snapshot import read_snapshot
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar
from ordermart.model.measures import MEASURES
from ordermart.model.relationships import MODEL_COLUMNS
from ordermart.model.slicing import slice_measures
from ordermart.model.star import StarSchema
from ordermart.operators.profiling import content_totals
from ordermart.plans.catalog import discover_queries
from ordermart.reports.dashboard import COVERAGE_CALENDAR
from ordermart.session import build_session
from ordermart.sources.csv_files import raw_csv_path
from ordermart.sources.parquet_files import read_raw_table, read_raw_tables
from ordermart.sources.table_sets import key_by_raw_name
from ordermart.sources.tables import (
    CORE_TABLES,
    ORDER_UPDATES,
    ORDERS,
    RAW_TABLES,
    Table,
)
from ordermart.sources.versioned_folder import VersionedFolder
from ordermart.sources.warehouse import open_target
from ordermart.streaming.landing import STREAM_JOBS

Arguments = argparse.Namespace

# Read the password from the environment, since CLI arguments are visible in the process list.
PASSWORD_VARIABLE = "ORDERMART_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        args.run(args)
    except (DataCheckError, FileNotFoundError, PySparkException, ValueError) as error:
        print(f"ordermart: {error}", file=sys.stderr)
        return 1
    return 0


def _run_refresh(args: Arguments) -> None:
    """Clean and load raw CSV exports, publish the star schema, and write the predefined query results."""
    files = dict(args.file)
    star = refresh(
        build_session(), args.exports, args.mart, args.namespace, args.calendar, files
    )
    _save_or_show(yearly_headlines(star).orderBy("year"), args)


def _run_load(args: Arguments) -> None:
    """Clean raw CSV exports and append them exactly once to a database or a warehouse folder."""
    spark = build_session()
    credentials = (
        {"password": os.environ[PASSWORD_VARIABLE]}
        if PASSWORD_VARIABLE in os.environ
        else {}
    )
    target = open_target(
        spark, args.target, args.namespace, dict(args.option) | credentials
    )
    paths = {
        table: raw_csv_path(args.exports, table, dict(args.file))
        for table in CORE_TABLES
    }
    for table, count in load_exports(spark, paths, target).items():
        print(f"{table.clean_name:32}{count}")


def _run_dashboard(args: Arguments) -> None:
    """Snapshot a refreshed mart, and write the dashboard's datasets to its dashboard folder."""
    dashboard_dir = f"{args.mart}/dashboard"
    datasets = publish_dashboard(
        _read_star(args), dashboard_dir, args.coverage, args.by_day
    )
    _save_or_show(dashboard_inventory(datasets), args)


def _run_slice(args: Arguments) -> None:
    """Evaluate measures on a refreshed mart, grouped by model columns and filtered by slicers."""
    filters = defaultdict(list)
    for column, value in args.where:
        filters[column].append(value)
    if args.snapshot:
        star = read_snapshot(build_session(), f"{args.mart}/dashboard/model")
    else:
        star = _read_star(args)
    result_df = slice_measures(star, args.measures, args.by, filters)
    _save_or_show(result_df.orderBy(*args.by) if args.by else result_df, args)


def _run_sql(args: Arguments) -> None:
    """Run an SQL query on the dimensions and facts of a refreshed mart."""
    create_session_views(_read_star(args))
    _save_or_show(build_session().sql(args.statement), args)


def _run_ingest(args: Arguments) -> None:
    """Convert raw CSV exports to raw Parquet tables, which the named queries read."""
    raw_tables = ingest_csv(
        build_session(), args.exports, args.data_dir, dict(args.file)
    )
    _save_or_show(content_totals(key_by_raw_name(raw_tables)), args)


def _run_query(args: Arguments) -> None:
    """Run a named query on a folder of raw Parquet tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(f"Unknown query {args.name!r}. See: ordermart list queries")
    _save_or_show(queries[args.name](build_session(), args.data_dir), args)


def _update(args: Arguments) -> None:
    """Apply order updates to an order store, initializing it from the raw orders if needed."""
    spark = build_session()
    store = OrderStore(spark, args.store)
    updates_df = read_raw_table(spark, args.data_dir, ORDER_UPDATES)
    if not store.orders.exists():
        store.initialize(read_raw_table(spark, args.data_dir, ORDERS))
    if args.append_only:
        _save_or_show(store.append(updates_df).groupBy("outcome").count(), args)
    else:
        store.merge(updates_df)
        _save_or_show(store.orders.read().groupBy("change").count(), args)


def _run_history(args: Arguments) -> None:
    """Apply order updates to the version history, initializing it from the raw orders if needed."""
    spark = build_session()
    history = OrderHistory(spark, args.folder)
    updates_df = read_raw_table(spark, args.data_dir, ORDER_UPDATES)
    if not history.exists():
        history.initialize(read_raw_table(spark, args.data_dir, ORDERS))
    history.apply(updates_df)
    _save_or_show(history.versions(), args)


def _run_audit(args: Arguments) -> None:
    """Store the raw rows that fail a data-quality check, and count them per table and check."""
    spark = build_session()
    audit = audit_tables(
        spark, read_raw_tables(spark, args.data_dir, AUDITED_TABLES), args.folder
    )
    _save_or_show(audit.summary.orderBy("failing_rows", ascending=False), args)


def _run_stream(args: Arguments) -> None:
    """Incrementally update a table as Parquet files arrive in a folder of raw tables."""
    job = STREAM_JOBS[args.job](
        build_session(), args.data_dir, args.folder, args.interval
    )
    _save_or_show(job.wait(), args)


def _run_paths(args: Arguments) -> None:
    """Print the current or unused data paths of a versioned output folder."""
    folder = VersionedFolder(build_session(), args.folder)
    for path in (
        folder.unused_paths() if args.unused else folder.require_current().paths
    ):
        print(path)


def _run_list(args: Arguments) -> None:
    """List the named queries, the measures, or the model columns with their tables."""
    entries = {
        "queries": {name: query.__doc__ for name, query in discover_queries().items()},
        "measures": dict.fromkeys(MEASURES, ""),
        "columns": MODEL_COLUMNS,
    }
    for name, description in entries[args.what].items():
        print(f"{name:32}{description}".rstrip())


def _read_star(args: Arguments) -> StarSchema:
    return read_refreshed_star(build_session(), args.mart)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no equals sign")
    return key, value


def _parse_slicer(text: str) -> tuple[str, str | None]:
    column, value = _parse_key_value(text)
    return column, value or None


def _parse_table_file(text: str) -> tuple[Table, str]:
    table_name, file_name = _parse_key_value(text)
    tables = {table.name: table for table in RAW_TABLES}
    if table_name not in tables:
        raise argparse.ArgumentTypeError(f"choose a table from: {', '.join(tables)}")
    return tables[table_name], file_name


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    output_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )

    exports_parser = argparse.ArgumentParser(add_help=False)
    exports_parser.add_argument(
        "exports", help="a folder of raw_<table>.csv files or folders"
    )
    repeatable = {"action": "append", "default": []}
    exports_parser.add_argument(
        "--file",
        **repeatable,
        type=_parse_table_file,
        metavar="TABLE=NAME",
        help="a table's own file name",
    )

    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    data_help = "a folder of raw_<table>.parquet tables"
    mart_help = "the output folder of a refresh"
    date_range_kwargs = {"type": Calendar.parse, "metavar": "START/END"}

    command = add_command("refresh", _run_refresh, exports_parser, output_parser)
    command.add_argument("mart", help="the output folder")
    command.add_argument(
        "--namespace", default="ordermart", help="where in the catalog to publish"
    )
    command.add_argument(
        "--calendar",
        **date_range_kwargs,
        default=DEFAULT_CALENDAR,
        help="the reported days (%(default)s)",
    )

    command = add_command("load", _run_load, exports_parser)
    command.add_argument(
        "target",
        help=f"a folder, or a JDBC URL with its password in ${PASSWORD_VARIABLE}",
    )
    command.add_argument(
        "--namespace",
        default="ordermart_loads",
        help="where in the catalog a folder's tables appear",
    )
    command.add_argument(
        "--option",
        **repeatable,
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="for Spark's JDBC source",
    )

    command = add_command("dashboard", _run_dashboard, output_parser)
    command.add_argument("mart", help=mart_help)
    command.add_argument(
        "--coverage",
        **date_range_kwargs,
        default=COVERAGE_CALENDAR,
        help="the days of the revenue trend (%(default)s)",
    )
    command.add_argument(
        "--by-day",
        action="store_true",
        help="partition the snapshot's facts by purchase date",
    )

    command = add_command("slice", _run_slice, output_parser)
    command.add_argument("mart", help=mart_help)
    command.add_argument("measures", nargs="+")
    command.add_argument(
        "--snapshot",
        action="store_true",
        help="read the dashboard's snapshot, which is faster",
    )
    command.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    command.add_argument(
        "--where",
        nargs="+",
        action="extend",
        default=[],
        type=_parse_slicer,
        metavar="COLUMN=VALUE",
        help="repeat a column to select several values; no value selects the blanks",
    )

    command = add_command("sql", _run_sql, output_parser)
    command.add_argument("mart", help=mart_help)
    command.add_argument("statement")

    command = add_command("ingest", _run_ingest, exports_parser, output_parser)
    command.add_argument("data_dir", help="where to write the tables")

    command = add_command("query", _run_query, output_parser)
    command.add_argument("name")
    command.add_argument("data_dir", help=data_help)

    command = add_command("update", _update, output_parser)
    command.add_argument("data_dir", help=data_help)
    command.add_argument("store", help="the folder of the stored orders")
    command.add_argument(
        "--append-only", action="store_true", help="add new orders, change none"
    )

    command = add_command("history", _run_history, output_parser)
    command.add_argument("data_dir", help=data_help)
    command.add_argument("folder", help="where the versions are kept")

    command = add_command("audit", _run_audit, output_parser)
    command.add_argument("data_dir", help=data_help)
    command.add_argument("folder", help="where the findings are kept")

    command = add_command("stream", _run_stream, output_parser)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("data_dir", help=data_help)
    command.add_argument("folder", help="where the job keeps its table and checkpoints")
    command.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )

    command = add_command("paths", _run_paths)
    command.add_argument(
        "folder", help="for example <mart>/exports or <mart>/dashboard/datasets"
    )
    command.add_argument(
        "--unused", action="store_true", help="print the superseded folders instead"
    )

    command = add_command("list", _run_list)
    command.add_argument("what", choices=("queries", "measures", "columns"))
    return parser
