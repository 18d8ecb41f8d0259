from datetime import date, datetime

import pytest

from tests.support import products, collect_rows, sale, table, collect_formatted_rows
from tillhouse.jobs import checks, metrics, monitoring
from tillhouse.operators import constraints
from tillhouse.sources.catalog import (
    DIM_CUSTOMER,
    DQ_METRICS,
    RECORDED_METRICS,
    STG_PRODUCTS,
    STG_SALES,
)

TODAY = date(2025, 6, 30)


@pytest.mark.parametrize(
    ("known", "rejected", "orphans"), [([1], 1, 2), ([], 3, 3), ([1, 9], 0, 1)]
)
def test_sale_with_null_product_id_is_orphaned_but_not_rejected(
    spark, known, rejected, orphans
):
    staged_df = table(
        spark,
        STG_SALES,
        [sale(1), sale(2, product_id=9), sale(3, product_id=None, quantity=None)],
    )
    assert collect_rows(
        checks.run_sales_checks(staged_df, products(spark, *known))
    ) == [
        (checks.INVALID_VALUES, "Success", 0),
        (checks.MISSING_PRODUCTS, "Warning", rejected),
        (checks.REJECTED_SALES, "Failed", rejected),
    ]
    assert (
        checks.find_orphan_sales(staged_df, products(spark, *known)).count() == orphans
    )


def test_column_rules_count_violations_without_raising(spark):
    values = [
        ("ab", "99.99"),
        ("\U0002000bb", "-100.00"),
        ("ab ", None),
        (None, "999999999999999999.99"),
    ]
    rules = [
        constraints.not_null("t"),
        constraints.max_length("t", 2),
        constraints.decimal_range("d", "decimal(4,2)"),
    ]
    assert collect_rows(
        constraints.count_violations(
            table(spark, "t string, d decimal(20,2)", values), rules
        )
    ) == [
        ("d", "decimal_range", 4, 2),
        ("t", "max_length", 4, 1),
        ("t", "not_null", 4, 1),
    ]


def test_composite_key_is_violated_by_duplicates_or_any_null(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (2, None)])
    assert collect_rows(constraints.key_violations(df, ["a", "b"])) == [
        (1, 1, "duplicate", 2),
        (2, None, "null", 1),
    ]


def test_lower_is_better_metric_fails_when_high_and_reports_max_as_worst(
    spark, warehouse
):
    # The email addresses are synthetic.
    for letters in ("abcd", "aabc", "aaab", "abcd"):
        customers_df = table(
            spark,
            DIM_CUSTOMER,
            [{"email": f"{letter}@shop.example"} for letter in letters],
        )
        warehouse.table(DQ_METRICS).append(
            metrics.measure_duplicate_emails(customers_df)
        )
    streaks_df = monitoring.find_failure_streaks(warehouse.read(DQ_METRICS))
    assert collect_formatted_rows(
        streaks_df, "first_metric_id", "failures", "worst_value"
    ) == [(2, 2, "50.0000")]


def test_dashboard_sorts_failures_first_within_category(spark):
    metric_rows = [
        (1, "2025-06-30", "Validity", "Newest", "99.95", "99.80", 458721, 225),
        (2, "2025-06-24", "validity ", "Failing", "98.67", "99.00", 458721, 6124),
        (3, "2025-06-25", "Accuracy", "Unrated", "50.00", None, 0, 0),
        (4, "2025-06-23", "Accuracy", "Too old", "1.00", "99.00", 1, 1),
    ]
    metrics_df = table(
        spark,
        RECORDED_METRICS,
        [(*row[:6], "Tills", None, None, None, *row[6:]) for row in metric_rows],
    )
    dashboard_df = monitoring.build_dashboard(metrics_df, datetime(2025, 6, 30, 23))
    assert collect_formatted_rows(
        dashboard_df, "sort_position", "metric_name", "status", "error_percentage"
    ) == [
        (1, "Unrated", "N/A", None),
        (2, "Failing", "Failed", "1.34"),
        (3, "Newest", "Passed", "0.05"),
    ]
