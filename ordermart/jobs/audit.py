"""Store the raw rows that fail data-quality checks, so that each failure can be traced to its export."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import is_untidy
from ordermart.jobs.guards import row_counts
from ordermart.operators.cleaning import apply_cleaning_steps
from ordermart.operators.order_checks import ORDER_SEQUENCES
from ordermart.operators.quality import (
    PRODUCT_DIMENSION_COLUMNS,
    count_matches,
    find_duplicate_rows,
)
from ordermart.operators.reshape import union_all, union_with_label
from ordermart.sources.parquet_files import write_parquet, write_parquet_tables
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    Table,
)
from ordermart.sources.versioned_folder import VersionedFolder

AUDITED_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CUSTOMERS,
    PRODUCTS,
)

DUPLICATE_ROW = "duplicate_row"


@dataclass(frozen=True)
class AuditResult:
    """The stored `failing_rows` of each table, and a `summary` of checked and failing rows per table and check."""

    findings: Tables
    summary: DataFrame

    def by_record(self) -> DataFrame:
        """Count failing rows per table, check and `record_id` (the table's first column)."""
        records_df = union_all(
            df.select(
                "table_name",
                F.col(table.fields[0].name).cast("string").alias("record_id"),
                "check_name",
            )
            for table, df in self.findings.items()
        )
        return records_df.groupBy(*records_df.columns).agg(
            F.count("*").alias("row_count")
        )


def audit_tables(
    spark: SparkSession, raw_tables: Tables, output_dir: str
) -> AuditResult:
    """Audit the raw tables and atomically replace the findings and summary in `output_dir`."""
    checked_counts = row_counts(raw_tables)
    with VersionedFolder(spark, output_dir).draft() as staging_path:
        findings = write_parquet_tables(
            spark,
            {
                table.raw_name: failing_rows(raw_tables[table], table)
                for table in raw_tables
            },
            staging_path,
        )
        summaries = {
            table.raw_name: _summarize_findings(
                findings[table.raw_name], table, checked_counts[table]
            )
            for table in raw_tables
        }
        summary_df = write_parquet(
            union_with_label("table_name", summaries), f"{staging_path}/summary"
        )
    return AuditResult(
        {table: findings[table.raw_name] for table in raw_tables}, summary_df
    )


def failing_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return each raw row once per failed check, with `table_name` and `check_name` as the first columns.

    Duplicates are detected after timestamp parsing, and every occurrence is reported.
    """
    columns = table.raw_schema.names
    cleaned_df = apply_cleaning_steps(
        raw_df.select(*columns, F.struct(*columns).alias("exported")), table
    )
    failed_checks = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in _row_checks(table).items())
        )
    )
    violations_df = cleaned_df.select(
        F.explode(failed_checks).alias("check_name"), "exported"
    )
    duplicates_df = find_duplicate_rows(cleaned_df, columns).select(
        F.lit(DUPLICATE_ROW).alias("check_name"), "exported"
    )
    return violations_df.union(duplicates_df).select(
        F.lit(table.raw_name).alias("table_name"), "check_name", "exported.*"
    )


def _row_checks(table: Table) -> dict[str, Column]:
    """Map check names to failure conditions on typed, flagged rows. Raw values are in the `exported` struct."""
    checks_by_table = {
        ORDERS: {
            "delivered_without_date": F.col("delivery_date_missing_flag"),
            **{
                name: F.col(later) < F.col(earlier)
                for name, (earlier, later) in ORDER_SEQUENCES.items()
            },
            "suspicious_approval": F.col("approval_date_suspicious_flag"),
            "extreme_delay": F.col("extreme_delivery_delay_flag"),
            "untidy_text": is_untidy("order_status"),
        },
        ORDER_ITEMS: {
            "negative_price": F.col("price") < 0,
            "negative_freight": F.col("freight_value") < 0,
        },
        ORDER_PAYMENTS: {
            "zero_installments": F.col("payment_installments") == 0,
            "zero_payment_value": F.col("payment_value") == 0,
        },
        ORDER_REVIEWS: {"shared_review_id": F.col("shared_review_id_flag")},
        CUSTOMERS: {"untidy_text": is_untidy("customer_city")},
        PRODUCTS: {
            "zero_weight": F.col("zero_weight_flag"),
            "zero_dimension": _any(
                *(F.col(dimension) == 0 for dimension in PRODUCT_DIMENSION_COLUMNS)
            ),
            "missing_category": F.col("missing_category_flag"),
        },
    }
    parse_failures = (
        F.isnull(name) & F.col("exported")[name].isNotNull()
        for name in table.timestamp_columns
    )
    return {
        "unreadable_timestamp": _any(*parse_failures),
        **checks_by_table.get(table, {}),
    }


def _any(*conditions: Column) -> Column:
    return F.array_contains(F.array(F.lit(False), *conditions), True)


def _summarize_findings(
    findings_df: DataFrame, table: Table, checked_count: int
) -> DataFrame:
    check_names = (*_row_checks(table), DUPLICATE_ROW)
    counts_df = count_matches(
        findings_df, {name: F.col("check_name") == name for name in check_names}
    )
    checked_rows = F.lit(checked_count).cast("long").alias("checked_rows")
    return counts_df.select(
        "check_name", checked_rows, F.col("row_count").alias("failing_rows")
    )
