"""Test plans on small edge-case inputs against manually calculated results."""

import pytest

from tests.support import sale, collect_formatted_rows, write_inputs
from tillhouse.plans import all_plans

PLANS = all_plans()


def version(product_id, effective=None, expiration=None, is_current=True, **attributes):
    validity = {
        "effective_date": effective,
        "expiration_date": expiration,
        "is_current": is_current,
    }
    return {"product_id": product_id, **validity, **attributes}


@pytest.fixture
def answer(spark, tmp_path):
    def run_plan(plan_name, *columns, **tables):
        default_tables = {
            "dim_product": [version(product_id) for product_id in range(1, 8)],
            "dim_store": [{"store_id": 1}],
        }
        return collect_formatted_rows(
            PLANS[plan_name].run(
                spark, write_inputs(tmp_path, **default_tables | tables)
            ),
            *columns,
        )

    return run_plan


def make_sales_with_prices(*prices):
    return [
        sale(i, product_id=i, price=price) for i, price in enumerate(prices, start=1)
    ]


def test_top_products_breaks_ties_by_lowest_product_id(answer):
    ranking = answer(
        "top_products_per_store",
        "revenue_rank",
        "product_id",
        stg_sales=make_sales_with_prices(*"1292876"),
    )
    assert ranking == [(1, 3), (2, 5), (3, 6), (4, 7), (5, 2)]


def test_abc_classes_change_exactly_at_80_and_95_percent(answer):
    classes = answer(
        "product_abc_classes",
        "product_id",
        "abc_class",
        stg_sales=make_sales_with_prices("50", "30", "15", "5", "0"),
    )
    assert classes == [(1, "A"), (2, "A"), (3, "B"), (4, "C")]


def test_rollup_distinguishes_null_category_from_subtotal(answer):
    dim_product = [version(1, category="Toys "), version(2)]
    tables = {"stg_sales": make_sales_with_prices("1", "2"), "dim_product": dim_product}
    rollup = answer("sales_star_rollup", "total_level", "category", "revenue", **tables)
    assert rollup[-3:] == [(6, None, "2.00"), (6, "toys", "1.00"), (7, None, "3.00")]


def test_quarterly_revenue_compares_same_quarter_of_prior_year(answer):
    sales = [
        sale(1, sale_date=f"{year}-03-31", quantity=year % 10)
        for year in (2022, 2024, 2025)
    ]
    quarters = answer(
        "supplier_quarterly_revenue",
        "year",
        "revenue",
        "revenue_year_before",
        stg_sales=sales,
    )
    assert quarters == [
        (2022, "5.00", None),
        (2024, "10.00", None),
        (2025, "12.50", "10.00"),
    ]


def test_job_health_counts_failures_since_last_success(answer):
    runs = [
        (1, "Load", "2025-01-01 00:00:00", "2025-01-01 00:00:10", "Failed", 9),
        (2, "LOAD ", "2025-01-02 00:00:00", "2025-01-02 00:00:20", "success", 5),
        (3, "Load", "2025-01-03 00:00:00", None, "FAILED", None),
    ]
    assert answer("etl_job_health", etl_audit=runs) == [
        ("load", 3, 1, 2, 5, "2025-01-02 00:00:20", 1, 15.0)
    ]


def test_reconciliation_and_store_metrics_account_for_each_row(answer):
    sales = [
        sale(1),
        sale(1, load_date=None),
        sale(2, product_id=99),
        sale(3, product_id=None, quantity=0),
    ]
    assert answer("load_reconciliation", stg_sales=sales) == [
        (None, 1, 1, 0, 0, 1, "2.50", "2.50"),
        ("2025-06-30", 3, 1, 1, 1, 0, "5.00", "2.50"),
    ]
    assert answer("dq_store_daily_metrics", stg_sales=sales) == [
        (1, None, 1, "100.0000", "100.0000", "0.0000", "Failed"),
        (1, "2025-06-30", 3, "66.6667", "33.3333", "100.0000", "Failed"),
    ]
    assert answer("check_foreign_key", stg_sales=sales) == [
        ("stg_sales", "product_id", 99, 1)
    ]


def test_completeness_does_not_count_empty_string_as_missing(answer):
    assert answer(
        "dq_completeness", stg_products=[{"product_name": ""}, {"category": " "}, {}]
    ) == [(2, 2, 3)]


def test_replaces_only_invalid_prices_with_max_list_price(answer):
    catalog_rows = [
        (1, "A", "3.00"),
        (1, "A", "4.00"),
        (2, "B", "9.00"),
        (3, "C", "0.00"),
    ]
    prices = answer(
        "update_from_join",
        "product_id",
        "price",
        stg_sales=make_sales_with_prices("0", "1", None),
        product_catalog=catalog_rows,
    )
    assert prices == [(1, "4.00"), (2, "1.00"), (3, None)]


def test_scd2_merge_keeps_untracked_attributes_of_new_product(answer):
    stg_products = [(1, "Renamed", "Toys", 7, None), (2, "Mug", "Kitchen", 8, None)]
    dim_product = [version(1, product_name="Lamp", category="Toys", supplier_id=3)]
    merged = answer(
        "scd2_category_merge",
        "product_name",
        "supplier_id",
        stg_products=stg_products,
        dim_product=dim_product,
    )
    assert merged == [("Lamp", 3), ("Mug", 8)]


def test_version_superseded_on_effective_date_is_not_latest(answer):
    dim_product = [
        version(1, "2025-01-01", "2025-01-01", False, supplier_id=9),
        version(1, "2025-01-01", supplier_id=2),
    ]
    stg_products = [{"product_id": 1, "supplier_id": 9}]
    assert answer(
        "reassigned_products", stg_products=stg_products, dim_product=dim_product
    ) == [(1, 2, None, 9, None)]


def test_detects_and_repairs_scd2_gaps_and_overlaps(answer):
    dim_product = [
        version(1, "2025-01-01", "2025-02-01", False),
        version(1, "2025-02-02"),
    ]
    dim_product += [
        version(2, "2025-01-01", "2025-02-02", False),
        version(2, "2025-02-01"),
        version(3, is_current=None),
    ]
    violations = answer(
        "scd2_history_check",
        "member_id",
        "has_gap",
        "has_overlap",
        dim_product=dim_product,
    )
    assert violations == [(1, True, False), (2, False, True), (3, False, False)]
    assert answer(
        "scd2_history_repair",
        "product_id",
        "effective_date",
        "expiration_date",
        dim_product=dim_product,
    ) == [
        (1, "2025-01-01", "2025-02-02"),
        (1, "2025-02-02", None),
        (2, "2025-01-01", "2025-02-01"),
        (2, "2025-02-01", None),
        (3, "2024-01-01", None),
    ]


def test_late_corrections_split_version_in_effect(answer):
    name_changes = [
        ("2025-03-01", "C"),
        ("2025-02-01", "X"),
        ("2025-02-01", "b"),
        ("2025-01-01", "B"),
        ("2024-01-01", "Y"),
    ]
    corrections = [
        (i, 1, name, None, None, day, None)
        for i, (day, name) in enumerate(name_changes)
    ]
    tables = {
        "dim_product": [version(1, "2025-01-01", product_name="A")],
        "stg_product_corrections": corrections,
    }
    columns = "product_name", "effective_date", "expiration_date", "is_current"
    versions = answer("scd2_late_correction", *columns, **tables)
    assert versions == [
        ("B", "2025-01-01", "2025-03-01", False),
        ("C", "2025-03-01", None, True),
    ]


def test_replenishment_transfers_surplus_before_ordering(answer):
    inventory = [
        (store_id, 1, store_id, "2025-06-01", stock, None)
        for store_id, stock in enumerate([-4, 5, 17, 15, 10, 6])
    ]
    stores = [{"store_id": store_id} for store_id in range(6)]
    tables = {
        "dim_product": [version(1, supplier_id=8, reorder_level=5)],
        "dim_store": stores,
    }
    assert answer("stock_replenishment_plan", stg_inventory=inventory, **tables) == [
        (1, 0, 2, "transfer", None, 7),
        (1, 0, 3, "transfer", None, 3),
        (1, 1, None, "order", 8, 3),
        (1, 1, 3, "transfer", None, 2),
    ]
