"""Tests for persistent warehouse operations: correction cost, change feed, key constraints, compaction and quality."""

from datetime import date

import pytest

from tests.support import (
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
    write_inputs,
)
from tillhouse import Warehouse
from tillhouse.cli import main
from tillhouse.jobs import keys
from tillhouse.jobs.sales import Sales
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.operations import warehouse_compaction
from tillhouse.sources import catalog

MONTHS = [str(date(2024 + i // 12, i % 12 + 1, 5)) for i in range(18)]
HISTORICAL_SALES = [sale(i, sale_date=MONTHS[i % 18], store_id=i) for i in range(900)]
LATE_CORRECTIONS = [{**row, "quantity": 7} for row in HISTORICAL_SALES[:18]]


def test_key_violations_reject_entire_write_or_are_quarantined(spark, warehouse):
    existing_rows = [
        {"product_id": 1, "is_current": True},
        {"product_id": 2, "is_current": False},
    ]
    warehouse.publish(
        catalog.DIM_PRODUCT, table(spark, catalog.DIM_PRODUCT, existing_rows)
    )
    incoming_df = table(
        spark, "product_id bigint", [(1,), (2,), (3,), (3,), (4,), (None,)]
    )
    with pytest.raises(ConstraintViolation, match="the keys of dim_product"):
        keys.append_with_key_checks(warehouse, catalog.DIM_PRODUCT, incoming_df)
    assert warehouse.read(catalog.DIM_PRODUCT).count() == 2
    keys.append_or_quarantine(warehouse, catalog.DIM_PRODUCT, incoming_df)
    assert collect_rows(
        warehouse.read(catalog.DIM_PRODUCT).where("is_current"), "product_id"
    ) == [(1,), (2,), (4,)]
    assert collect_rows(
        warehouse.read(catalog.KEY_VIOLATION_QUARANTINES["dim_product"]),
        "product_id",
        "reasons",
    ) == [
        (None, "null_product_id"),
        *[(product_id, "repeated_product_id") for product_id in (1, 3, 3)],
    ]


def test_monthly_loads_are_compacted_to_one_file_per_month(spark, tmp_path):
    staged_rows = [
        sale(1, load_date=day) for day in ("2025-06-30", "2025-07-01", None)
    ] + [sale(2, sale_date=None)]
    report_df = warehouse_compaction(
        spark,
        write_inputs(tmp_path, stg_sales=staged_rows, dim_product=[{"product_id": 1}]),
    )
    assert collect_formatted_rows(report_df) == [
        (None, 1, 1, "2.50", 1, 1, 1),
        (202506, 3, 3, "7.50", 3, 3, 1),
    ]


def test_quality_command_stores_metrics_idempotently_and_lists_failures_first(
    spark, tmp_path
):
    # The customer records are synthetic.
    data_dir = write_inputs(
        tmp_path / "inputs",
        stg_sales=[
            sale(1),
            sale(2, quantity=None),
            sale(3, product_id=9, quantity=0),
            sale(4, sale_date="2023-12-31"),
        ],
        stg_products=[(1, "", "Toys", 1, None)],
        dim_product=[{"product_id": 1, "category": "Toys", "is_current": True}],
        product_catalog=[(1, "A", "2.50"), (2, "a ", "1.00"), (3, None, "1.00")],
        dim_customer=[
            (1, "Ann", "a@shop.example", "ab-1 "),
            (2, "Ben", "b@shop.example", None),
        ],
        master_codes=[("AB-1", "postal"), ("toys", "category")],
        etl_audit=[
            (
                1,
                "Sales ETL",
                "2025-06-01 05:00:00",
                "2025-06-01 06:00:00",
                "Success",
                1,
            ),
            (
                2,
                "Sales ETL",
                "2025-06-02 05:00:00",
                "2025-06-02 06:00:00.000001",
                "Success",
                1,
            ),
        ],
    )
    for attempt in ("first", "again"):
        path_args = [
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--output",
            str(tmp_path / attempt),
        ]
        main(["quality", *path_args, "--as-of", "2025-06-30T23:00"])
    dashboard_df = spark.read.parquet(str(tmp_path / "again"))
    assert [
        row[1:]
        for row in collect_formatted_rows(
            dashboard_df, "sort_position", "metric_name", "metric_value", "status"
        )
    ] == [
        ("Customer Address Accuracy", "50.0000", "Failed"),
        ("Product Category Accuracy", "100.0000", "Passed"),
        ("Sales Quantity Completeness", "75.0000", "Failed"),
        ("Product Name Completeness", "100.0000", "Passed"),
        ("Date Range Consistency", "75.0000", "Failed"),
        ("Price Consistency", "75.0000", "Failed"),
        ("Data Freshness", "75.0000", "Failed"),
        ("On-Time Daily Loads", "50.0000", "Failed"),
        ("Unique Product Codes", "50.0000", "Failed"),
        ("Duplicate Customer Records", "0.0000", "Passed"),
        ("Positive Sales Quantities", "50.0000", "Failed"),
        ("Valid ProductID References", "75.0000", "Failed"),
    ]
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read(catalog.DQ_METRICS).count()
        == 12
    )
