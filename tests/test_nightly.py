import shutil
from datetime import datetime

import pytest

from tests.support import (
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
    write_inputs,
)
from tillhouse import Inputs, Warehouse
from tillhouse.cli import main
from tillhouse.jobs.sales import Sales
from tillhouse.sources import catalog

FIRST_NIGHT = datetime(2025, 6, 30, 23)
LATER_NIGHT = datetime(2025, 7, 2, 23)
DATA_TABLES = (
    catalog.DIM_PRODUCT,
    catalog.DIM_SUPPLIER,
    catalog.DIM_DATE,
    catalog.FACT_SALES,
    catalog.FACT_INVENTORY,
    catalog.FACT_SALES_CHANGES,
    catalog.FACT_SALES_TREND,
    catalog.FACT_DAILY_SUMMARY,
    catalog.DQ_METRICS,
    catalog.QUARANTINED_COUNTS,
    catalog.QUARANTINED_FACT_SALES,
)
STAGING_ROWS = {
    "stg_sales": [
        sale(1),
        sale(1),
        sale(2, product_id=2, quantity=-4),
        sale(3, product_id=9),
        sale(4, store_id=None),
    ],
    "stg_products": [
        (1, "Lamp", "Furn", 1, "2025-06-30 08:00:00"),
        (2, "Mug", "KitchenWare", 1, "2025-06-30"),
    ],
    "stg_suppliers": [{"supplier_id": 1, "supplier_name": "Works"}],
    "stg_inventory": [
        (1, 1, 1, "2025-06-28", 6, "2025-06-30"),
        (2, 1, 8, "2025-06-30", 2, "2025-06-30"),
    ],
    "dim_product": [(1, "Lamp", "Lighting", 1, "2025-01-01", None, True, 5)],
    "dim_store": [{"store_id": 1}],
}


def snapshot_tables(warehouse):
    return {
        spec.name: collect_formatted_rows(warehouse.read(spec), *spec.data_columns)
        for spec in DATA_TABLES
    }


def versions(warehouse):
    return [
        warehouse.table(spec).manifest().version
        for spec in (*DATA_TABLES, catalog.ETL_AUDIT)
    ]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **STAGING_ROWS)
    )


@pytest.fixture(scope="module")
def unbroken(spark, inputs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(
        [
            "nightly",
            "--data",
            inputs.folder,
            "--warehouse",
            root,
            "--as-of",
            str(FIRST_NIGHT),
        ]
    )
    return Warehouse(spark, root)


def test_nightly_run_cleanses_and_merges_before_loading(unbroken):
    snapshot = snapshot_tables(unbroken)
    assert [(row[0], row[2], row[6]) for row in snapshot["dim_product"]] == [
        (1, "Furniture", True),
        (1, "Lighting", False),
        (2, "Kitchen", True),
    ]
    assert [(row[0], row[4]) for row in snapshot["fact_sales"]] == [
        (1, "2.50"),
        (1, "2.50"),
        (2, "10.00"),
        (4, "2.50"),
    ]
    assert [(row[1], row[3:]) for row in snapshot["fact_sales_changes"]] == [
        (2, row) for row in snapshot["fact_sales"]
    ]
    assert snapshot["fact_inventory"] == [(1, 1, "2025-06-28", 6, 5)]
    assert snapshot["fact_daily_summary"] == [
        ("2025-06-30", 1, 1, "5.00", 2),
        ("2025-06-30", 2, 1, "10.00", 4),
    ]
    assert [row[0] for row in snapshot["dim_date"]] == [20250628, 20250630]
    assert [
        len(snapshot[name])
        for name in ("dim_supplier", "quarantined_counts", "quarantined_fact_sales")
    ] == [1, 1, 1]


def test_checks_use_raw_sales_and_metrics_use_cleansed_sales(unbroken):
    audit = dict(
        collect_rows(unbroken.read(catalog.ETL_AUDIT), "job_name", "rows_affected")
    )
    assert (
        audit["Sales ETL - Invalid Data"],
        audit["Data Quality - Invalid Values"],
        audit["Sales ETL"],
    ) == (2, 1, 4)
    assert collect_rows(unbroken.read(catalog.DQ_METRICS), "invalid_records") == [
        (0,),
        (0,),
    ]


def test_stored_tables_can_be_queried_with_sql(inputs, unbroken, capsys):
    query = "SELECT sum(total_amount) FROM fact_sales JOIN dim_product USING (product_id) WHERE category = 'Kitchen'"
    main(["sql", query, "--data", inputs.folder, "--warehouse", unbroken.root])
    assert "10.00" in capsys.readouterr().out
