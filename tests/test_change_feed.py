from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    products,
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
)
from tillhouse.jobs import change_feed
from tillhouse.sources.catalog import (
    FACT_SALES,
    MONTHLY_REPORT,
    SALES_REPLICA,
    STG_SALES,
)
from tillhouse.sources.specs import TableSpec

FACT_ROWS_SPEC = TableSpec("fact_rows", FACT_SALES.data_fields)
KEPT = (1, 7, 1, "2025-01-05", "1.00", 1)
BLANK = (5, None, None, None, None, None)
SNAPSHOTS = [
    [],
    [KEPT, (2, 7, 1, "2025-01-05", "2.00", 2), (3, 7, 1, "2025-01-05", "4.00", 4)],
    [KEPT, (3, 7, None, "2025-02-05", "4.00", 4), BLANK],
    [KEPT, (3, 7, None, "2025-02-05", "4.00", 4), BLANK],
    [KEPT, (2, 7, 1, "2025-03-05", "8.00", 8)],
]


@pytest.fixture
def states(spark, warehouse):
    """Return the fact table snapshots after recording the changes between them in the warehouse's change feed."""
    snapshots = [table(spark, FACT_ROWS_SPEC, rows) for rows in SNAPSHOTS]
    for version in (1, 2, 2, 3, 4):
        change_feed.record_changes(
            warehouse, snapshots[version - 1], snapshots[version], version
        )
    return snapshots


def test_read_changes_returns_row_images_within_version_range(warehouse, states):
    changes_df = change_feed.read_changes(warehouse, 2, 3)
    all_columns = "product_id,store_id,sale_date,total_amount,quantity"
    assert collect_rows(
        changes_df, "operation", "transaction_id", "store_id", "changed_columns"
    ) == [
        (1, 2, 1, all_columns),
        (2, 5, None, all_columns),
        (3, 3, 1, "store_id,sale_date"),
        (4, 3, None, "store_id,sale_date"),
    ]
    assert all("/version=2/" in file for file in changes_df.inputFiles())
    assert collect_rows(
        change_feed.read_changes(warehouse).groupBy("version").count()
    ) == [(1, 3), (2, 4), (4, 3)]


@pytest.mark.parametrize(
    "deliveries", [(1, 2, 1, 3, 4, 2), (1, 4)], ids=["repeated", "skipping"]
)
def test_replica_matches_highest_delivered_version(warehouse, states, deliveries):
    for step, version in enumerate(deliveries, start=1):
        change_feed.update_replica(warehouse.reopened(), version)
        assert_same_rows(
            warehouse.read(SALES_REPLICA).select(*FACT_ROWS_SPEC.columns),
            states[max(deliveries[:step])],
        )
    assert collect_rows(
        warehouse.read(SALES_REPLICA), "transaction_id", "last_version"
    ) == [(1, 1), (2, 4)]


def test_correction_restates_both_months_idempotently(warehouse, states):
    change_feed.initialize_monthly_report(warehouse, states[1], version=1)
    for _ in range(2):
        change_feed.update_monthly_report(warehouse, version=2)
    assert collect_formatted_rows(warehouse.read(MONTHLY_REPORT)) == [
        (None, None, "0.00", 0, "0.00", 0),
        (2025, 1, "1.00", 1, "-6.00", -6),
        (2025, 2, "4.00", 4, "4.00", 4),
    ]


def test_backfill_from_staging_extends_existing_feed(spark, warehouse):
    loads = [("2025-01-05", 1), ("2025-02-05", 9), ("2025-03-05", 1), ("2025-04-05", 1)]
    staged_df = table(
        spark,
        STG_SALES,
        [sale(1, load_date=day, product_id=product_id) for day, product_id in loads],
    )
    cutoff_dates = [date(2025, month, 1) for month in (2, 3, 4, 5)]
    for num_cutoffs in (2, 4):
        change_feed.backfill_change_feed(
            warehouse, staged_df, products(spark, 1), cutoff_dates[:num_cutoffs]
        )
    assert collect_rows(
        change_feed.read_changes(warehouse), "version", "operation"
    ) == [(1, 2), (2, 1), (3, 2)]


def test_update_replica_rejects_unpublished_version(warehouse):
    with pytest.raises(ValueError, match="has not reached version 1"):
        change_feed.update_replica(warehouse, 1)
