from datetime import date, datetime, timedelta
from itertools import count

import pytest

from tests.support import products, collect_rows, sale, table, collect_formatted_rows
from tillhouse import Warehouse
from tillhouse.jobs import checks
from tillhouse.jobs.audit import audited
from tillhouse.sources.catalog import (
    ACCEPTED_SALES,
    ETL_AUDIT,
    FACT_SALES,
    QUARANTINED_SALES,
    STG_SALES,
)


def outcomes(warehouse):
    return [
        row[1:]
        for row in collect_rows(
            warehouse.read(ETL_AUDIT), "audit_id", "status", "rows_affected"
        )
    ]


def get_loaded_transaction_ids(warehouse):
    return [
        transaction_id
        for (transaction_id,) in collect_rows(
            warehouse.read(FACT_SALES), "transaction_id"
        )
    ]


def log_success(spark, warehouse, end_time):
    warehouse.table(ETL_AUDIT).append(
        table(spark, ETL_AUDIT, [(1, "sales etl ", None, end_time, "SUCCESS", 0)])
    )


def test_audit_records_start_and_end_times(spark, tmp_path):
    minutes = count()
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        lambda: datetime(2025, 1, 1) + timedelta(minutes=next(minutes)),
    )
    with audited(warehouse, "Nap"):
        warehouse.clock()
    timestamps = collect_formatted_rows(
        warehouse.read(ETL_AUDIT), "start_time", "end_time"
    )
    assert timestamps == [("2025-01-01 00:00:00", "2025-01-01 00:02:00")]


def test_validation_accepts_or_quarantines_every_row(spark, warehouse):
    staged_df = table(
        spark,
        STG_SALES,
        [sale(1), sale(1), sale(2, price="0.00"), {"transaction_id": 3}],
    )
    assert checks.validate_sales(
        warehouse, staged_df, products(spark, 1), date(2024, 1, 1), date(2025, 6, 30)
    ) == (2, 2)
    assert collect_rows(warehouse.read(ACCEPTED_SALES)) == collect_rows(
        staged_df.where("transaction_id = 1")
    )
    assert collect_rows(
        warehouse.read(QUARANTINED_SALES), "transaction_id", "reasons"
    ) == [
        (2, "invalid_price"),
        (3, "unknown_product,invalid_quantity,invalid_price,invalid_date"),
    ]
    assert outcomes(warehouse) == [("Success", 2), ("Success", 2)]
