from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import sort_rows, collect_rows, table, collect_formatted_rows
from tillhouse.jobs import dimensions
from tillhouse.jobs.dimensions import PRODUCT_SCD_CONFIG
from tillhouse.operators.history import ScdHistory
from tillhouse.operators.validity import find_history_violations, with_value_as_of
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    QUARANTINED_PRODUCTS,
    STG_PRODUCTS,
    STG_SUPPLIERS,
)

TODAY = date(2025, 6, 30)
LAMP = (1, "Lamp", None, 10, "2025-01-01", None, True, 5)


def run_scd2_merge(
    spark, versions, records, effective_date=TODAY, tracking=PRODUCT_SCD_CONFIG
):
    history = ScdHistory(table(spark, DIM_PRODUCT, versions), tracking)
    return collect_formatted_rows(
        history.merge(table(spark, STG_PRODUCTS, records), effective_date)
    )


def test_scd2_adds_version_for_reverted_value_but_not_unchanged_value(spark):
    versions = []
    for day, name in ((1, "A"), (2, "B"), (3, "A"), (4, "A")):
        versions = run_scd2_merge(
            spark, versions, [(1, name, None, None, None)], date(2025, 6, day)
        )
    assert [(row[1], *row[4:7]) for row in versions] == [
        ("A", "2025-06-01", "2025-06-02", False),
        ("A", "2025-06-03", None, True),
        ("B", "2025-06-02", "2025-06-03", False),
    ]
    assert find_history_violations(
        table(spark, DIM_PRODUCT, versions), "product_id"
    ).isEmpty()


def test_new_version_inherits_untracked_columns(spark):
    assert run_scd2_merge(spark, [LAMP], [(1, "Lamp", None, 11, None)]) == [
        (1, "Lamp", None, 10, "2025-01-01", "2025-06-30", False, 5),
        (1, "Lamp", None, 11, "2025-06-30", None, True, 5),
    ]


def test_change_detection_ignores_case_trailing_spaces_and_nulls(spark):
    assert run_scd2_merge(spark, [LAMP], [(1, "LAMP  ", "Lighting", None, None)]) == [
        LAMP
    ]


def test_null_safe_merge_detects_null_to_value_change_and_ignores_missing_records(
    spark,
):
    target_only_row = (2, *LAMP[1:])
    tracking = replace(PRODUCT_SCD_CONFIG, null_safe=True)
    versions = run_scd2_merge(
        spark, [LAMP, target_only_row], [(1, "Lamp", "", 10, None)], tracking=tracking
    )
    assert [(row[0], row[2], row[6]) for row in versions] == [
        (1, None, False),
        (1, "", True),
        (2, None, True),
    ]


@pytest.mark.parametrize(
    ("null_safe", "still_current"), [(False, [(2,), (3,)]), (True, [(3,)])]
)
def test_expire_compares_all_staged_records(spark, null_safe, still_current):
    versions_df = table(
        spark, DIM_PRODUCT, [(product_id, *LAMP[1:]) for product_id in (1, 2, 3)]
    )
    records = [
        (1, "Old", None, 10, "2025-06-01"),
        (1, "Lamp", None, 10, "2025-06-02"),
        (2, None, None, 10, None),
    ]
    history = ScdHistory(versions_df, replace(PRODUCT_SCD_CONFIG, null_safe=null_safe))
    result_df = history.expire(table(spark, STG_PRODUCTS, records), TODAY)
    assert result_df.count() == 3
    assert collect_rows(result_df.where("is_current"), "product_id") == still_current


names = st.sampled_from([None, "a", "A ", "b"])
ids = st.integers(1, 6)
days = st.sampled_from([None, *[date(2025, 1, day) for day in range(1, 8)]])
arrival_times = st.builds(
    datetime, st.just(2025), st.just(6), st.integers(1, 3), st.integers(0, 1)
)
version_lists = st.lists(
    st.tuples(
        ids, names, names, ids, days, days, st.sampled_from([None, True, False]), ids
    ),
    min_size=8,
    max_size=30,
)
record_lists = st.lists(
    st.tuples(st.integers(1, 8), names, names, st.none(), arrival_times),
    min_size=20,
    max_size=40,
)
spark_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@spark_test_settings
@given(versions=version_lists, records=record_lists)
def test_merge_by_day_matches_sequential_daily_merges(spark, versions, records):
    history = ScdHistory(table(spark, DIM_PRODUCT, versions), PRODUCT_SCD_CONFIG)
    for day in sorted({record[-1].date() for record in records}):
        versions = run_scd2_merge(
            spark,
            versions,
            [record for record in records if record[-1].date() == day],
            day,
        )
    assert (
        collect_formatted_rows(
            history.merge_by_day(table(spark, STG_PRODUCTS, records))
        )
        == versions
    )


@spark_test_settings
@given(versions=version_lists)
def test_as_of_lookup_uses_valid_version_with_latest_start_date(spark, versions):
    def get_expected_category(product_id, day):
        valid_versions = [
            (start, category)
            for key, _, category, _, start, end, _, _ in versions
            if key == product_id and (start or date.min) <= day < (end or date.max)
        ]
        return sort_rows(valid_versions)[-1][1] if valid_versions else None

    lookups = [
        (product_id, day)
        for product_id in range(1, 8)
        for day in (date(2024, 1, 1), *map(january, range(1, 9)))
    ]
    lookups_df = table(spark, "product_id bigint, day date", lookups)
    dimension_df = table(spark, DIM_PRODUCT, versions)
    result_df = with_value_as_of(
        lookups_df, "day", dimension_df, "product_id", "category"
    )
    assert collect_rows(result_df) == [
        (product_id, day, get_expected_category(product_id, day))
        for product_id, day in lookups
    ]


def january(day):
    return date(2025, 1, day)


def test_initial_load_quarantines_conflicting_and_null_keys(spark, warehouse):
    id_name_pairs = [
        (1, "lamp "),
        (1, "Lamp"),
        (2, "Desk"),
        (2, None),
        (None, "Mug"),
        (None, "Mug"),
    ]
    staged_df = table(
        spark,
        STG_PRODUCTS,
        [{"product_id": key, "product_name": name} for key, name in id_name_pairs],
    )
    dimensions.load_products(warehouse, staged_df)
    assert collect_formatted_rows(warehouse.read(DIM_PRODUCT)) == [
        (1, "Lamp", None, None, "2025-06-30", None, True, None)
    ]
    assert collect_rows(
        warehouse.read(QUARANTINED_PRODUCTS), "product_id", "product_name", "reasons"
    ) == [
        (None, "Mug", "null_key"),
        (2, None, "conflicting_key"),
        (2, "Desk", "conflicting_key"),
    ]
    with pytest.raises(ValueError, match="already loaded"):
        dimensions.load_products(warehouse, staged_df)


def test_add_new_suppliers_is_idempotent(spark, warehouse):
    staged_df = table(
        spark,
        STG_SUPPLIERS,
        [{"supplier_id": 1}, {"supplier_id": 1}, {"supplier_name": "No id"}],
    )
    assert [
        dimensions.add_new_suppliers(warehouse, staged_df, TODAY).rows for _ in range(2)
    ] == [1, 0]
    assert warehouse.read(DIM_SUPPLIER).count() == 1
