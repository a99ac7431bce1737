"""Tests that the SCD Type 2 order history does not depend on update arrival order."""

from datetime import datetime

import pytest

from ordermart.jobs.order_history import OrderHistory
from ordermart.sources.tables import ORDER_UPDATES, ORDERS
from ordermart.sources.versioned_folder import VersionedFolder
from tests.comparison import assert_same_rows
from tests.marketplaces import make_raw_df, records

FIRST, SECOND, THIRD = (datetime(2018, 11, day) for day in (1, 2, 3))
UPDATES = records(
    "update_id exported_at order_id order_status customer_id",
    (1, SECOND, "o1", "placed", None),
    (2, THIRD, "o1", "canceled", None),
    (3, SECOND, "new", "placed", None),
    (4, THIRD, None, "placed", None),
    # Late-arriving update that turns update 1 from a no-op into a change.
    (5, FIRST, "o1", "billed", None),
    # Ties with update 2 on exported_at.
    (6, THIRD, "o1", "shipped", "c1"),
    (7, FIRST, "new", "placed", None),
)
EXPECTED_VERSIONS = [
    ("o1", 1, "placed", None, None, FIRST, False, None),
    ("o1", 2, "billed", 5, FIRST, SECOND, False, "order_status"),
    ("o1", 3, "placed", 1, SECOND, THIRD, False, "order_status"),
    ("o1", 4, "shipped", 6, THIRD, None, True, "customer_id,order_status"),
    ("o2", 1, None, None, None, None, True, None),
    ("new", 1, "placed", 7, FIRST, None, True, None),
]


@pytest.fixture
def history(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path))
    history.initialize(
        make_raw_df(
            spark,
            ORDERS,
            records("order_id order_status", ("o1", "placed"), ("o2", None)),
        )
    )
    return history


def collect_versions(history):
    columns = "order_id version order_status update_id valid_from valid_to is_current changed_columns"
    return history.versions().select(*columns.split()).collect()


@pytest.mark.parametrize(
    "batches",
    [[UPDATES * 2, UPDATES], [UPDATES[:4], UPDATES[4:]], [UPDATES[4:], UPDATES[:4]]],
)
def test_late_tied_and_duplicate_updates_produce_same_history(spark, history, batches):
    for batch in batches:
        history.apply(make_raw_df(spark, ORDER_UPDATES, batch))
    assert_same_rows(collect_versions(history), EXPECTED_VERSIONS)


def test_interrupted_update_preserves_history_and_can_be_retried(
    spark, history, monkeypatch
):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    initial_versions = collect_versions(history)
    updates_df = make_raw_df(spark, ORDER_UPDATES, UPDATES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "commit", interrupt_commit)
        history.apply(updates_df)
    assert_same_rows(collect_versions(history), initial_versions)
    history.apply(updates_df)
    assert_same_rows(collect_versions(history), EXPECTED_VERSIONS)
