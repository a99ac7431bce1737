"""Tests for the failing rows and summary counts written by the data quality audit."""

from ordermart.jobs.audit import audit_tables
from ordermart.sources.tables import ORDER_ITEMS
from ordermart.sources.versioned_folder import VersionedFolder
from tests.comparison import assert_same_rows
from tests.marketplaces import make_raw_df, records

# The unparseable shipping_limit_date values are synthetic.
ORDER_ITEM_ROWS = records(
    "order_id shipping_limit_date price",
    (None, "soon", -1.0),
    (None, "2018-02-30 00:00:00", -1.0),
    ("o1", None, 5.0),
    ("o1", "2018-02-28 00:00:00", 5.0),
)


def test_audit_stores_raw_failing_rows_and_rerun_replaces_them(spark, tmp_path):
    audit = audit_tables(
        spark,
        {ORDER_ITEMS: make_raw_df(spark, ORDER_ITEMS, ORDER_ITEM_ROWS)},
        str(tmp_path),
    )
    failed_checks = ("unreadable_timestamp", "duplicate_row", "negative_price")
    findings_df = audit.findings[ORDER_ITEMS]
    assert findings_df.columns == [
        "table_name",
        "check_name",
        *ORDER_ITEMS.raw_schema.names,
    ]
    assert_same_rows(
        findings_df.select("check_name", "shipping_limit_date").collect(),
        [
            (check, row["shipping_limit_date"])
            for check in failed_checks
            for row in ORDER_ITEM_ROWS[:2]
        ],
    )
    assert_same_rows(
        audit.by_record().collect(),
        [("raw_order_items", None, check, 2) for check in failed_checks],
    )
    expected_counts = [
        *((check, 4, 2) for check in failed_checks),
        ("negative_freight", 4, 0),
    ]
    assert_same_rows(audit.summary.drop("table_name").collect(), expected_counts)

    audit_tables(
        spark,
        {ORDER_ITEMS: make_raw_df(spark, ORDER_ITEMS, ORDER_ITEM_ROWS[2:])},
        str(tmp_path),
    )
    current_path = VersionedFolder(spark, str(tmp_path)).require_current().path
    assert spark.read.parquet(f"{current_path}/raw_order_items").isEmpty()
