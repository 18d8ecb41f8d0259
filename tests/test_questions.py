"""Compare common business queries on a small dataset with hand-calculated results."""

import pytest

from tests.support import sale, collect_formatted_rows, write_inputs
from tillhouse.plans import questions

SALES = [
    sale(1, customer_id=7),
    sale(2, quantity=-2, product_id=9),
    sale(3, price="0.00", product_id=None, store_id=None),
    sale(
        4,
        sale_date="2024-12-31 23:59:59",
        load_date="2024-12-31 23:00:00",
        customer_id=8,
    ),
]
INVENTORY_ROWS = [
    (1, 1, 1, "2025-06-28 08:00:00", 1000, "2025-06-28"),
    (2, 1, 1, "2025-06-29 08:00:00", 0, "2025-06-29"),
    (3, 2, 1, "2025-06-29 08:00:00", 999, "2025-06-29"),
    (4, 2, 5, "2025-06-30 08:00:00", -1, None),
]
AUDIT_ROWS = [
    (1, "Sales ETL", "2025-06-27 05:00:00", "2025-06-27 05:30:00", "SUCCESS ", 10),
    (2, "Sales ETL", "2025-06-28 05:00:00", "2025-06-28 05:30:00", "failed", 0),
    (3, "Stock", "2025-06-29 05:00:00", "2025-06-29 05:30:00", "Success", 3),
    (4, "Stock", "2025-06-30 05:00:00", None, None, None),
]
EXPECTED_RESULTS = [
    (
        questions.receipt_lines,
        "receipt amount",
        [(1, "2.50"), (2, "-5.00"), (3, "0.00"), (4, "2.50")],
    ),
    (questions.impossible_sales, "transaction_id", [(3,), (4,)]),
    (questions.troubled_runs, "audit_id", [(2,)]),
    (questions.walk_in_sales, "transaction_id", [(2,)]),
    (questions.phone_like_products, "product_id", [(0,)]),
    (
        questions.count_plausibility,
        "inventory_id remark",
        [(1, "huge"), (2, "empty"), (3, None), (4, "negative")],
    ),
    (
        questions.run_severities,
        "audit_id level",
        [(1, "info"), (2, "error"), (3, "info"), (4, "warning")],
    ),
    (questions.sales_awaiting_load, "transaction_id", [(1,), (2,), (3,)]),
    (
        questions.shelf_availability,
        "store_id products availability_pct",
        [(1, 2, "50.0000"), (5, 1, "0.0000")],
    ),
    (
        questions.alias_usage,
        "alias records",
        [("electronic", 0), ("furn", 2), ("kitchenware", 0), ("office furniture", 0)],
    ),
    (
        questions.counts_with_stores,
        "inventory_id store_name",
        [(1, "Quay"), (2, "Quay"), (3, "Quay")],
    ),
    (
        questions.sales_with_postal_codes,
        "transaction_id postal_code",
        [(1, "X1"), (2, None), (3, None), (4, None)],
    ),
    (questions.catalog_products_sold, "product_id", [(1,)]),
    (questions.products_without_supplier, "product_id", [(2,), (3,)]),
    (questions.sales_of_unknown_products, "transaction_id", [(2,)]),
    (
        questions.store_takings,
        "",
        [(None, 2025, "0.00", 1), (1, 2024, "2.50", 1), (1, 2025, "-2.50", -1)],
    ),
    (questions.number_of_returns, "", [(1,)]),
    (
        questions.sales_gaps,
        "transaction_id product_id store_id customer_id",
        [(0, 1, 1, 2)],
    ),
    (questions.last_load_time, "", [("2025-06-27 05:30:00",)]),
    (questions.assortment, "product_id store_id", [(1, 1), (2, 1), (2, 5)]),
    (
        questions.active_days,
        "",
        [("2024-12-31",), ("2025-06-28",), ("2025-06-29",), ("2025-06-30",)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    categories = ["Cell PHONE ", "phones", "Furn", "furn ", None]
    return write_inputs(
        tmp_path_factory.mktemp("questions"),
        stg_sales=SALES,
        stg_inventory=INVENTORY_ROWS,
        etl_audit=AUDIT_ROWS,
        stg_products=[
            {"product_id": product_id, "category": category}
            for product_id, category in enumerate(categories)
        ],
        dim_product=[
            {"product_id": 1, "supplier_id": 1},
            {"product_id": 2, "supplier_id": 6},
            {"product_id": 3},
        ],
        dim_supplier=[{"supplier_id": 1}],
        dim_store=[{"store_id": 1, "store_name": "Quay"}],
        dim_customer=[{"customer_id": 7, "postal_code": "X1"}],
        product_catalog=[{"product_id": 1}, {"product_id": 2}, {"product_id": None}],
    )


@pytest.mark.parametrize(
    ("question", "columns", "expected"),
    EXPECTED_RESULTS,
    ids=[case[0].__name__ for case in EXPECTED_RESULTS],
)
def test_query_returns_expected_rows(spark, data_dir, question, columns, expected):
    assert (
        collect_formatted_rows(question(spark, data_dir), *columns.split()) == expected
    )
