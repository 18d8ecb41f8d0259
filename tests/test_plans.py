"""Compare plans with their reference SQL on typical data, edge cases with non-default settings, and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    get_data_dir,
    connect_duckdb,
    get_physical_plan,
    settings,
    write_inputs,
)
from tillhouse.plans import all_plans

PLANS = all_plans()
NON_DEFAULT_CONF = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# At this threshold the dimension is too large to broadcast, but the product IDs missing from it still fit.
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "2k"}


def assert_scales(rows):
    plan = get_physical_plan(rows)
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]


@contextmanager
def before_each_write(inspect):
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args):
        inspect(writer._df)
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def check(name, session, data_dir):
    plan = PLANS[name]
    result_df = plan.run(session, data_dir)
    assert_scales(result_df)
    if plan.sql:
        assert_matches_sql(result_df, plan.sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def checks(request, spark, tmp_path_factory):
    """Yield futures for the selected plans' checks, run concurrently because query planning dominates their runtime."""
    session = spark.newSession()
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        data_dir = write_inputs(input_dir, **generate_edge_case_tables(seed=1))
        for name, value in NON_DEFAULT_CONF.items():
            session.conf.set(name, value)
    else:
        data_dir = (
            write_inputs(input_dir)
            if request.param == "empty"
            else get_data_dir("sf0.001")
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_plans = [
        case["name"] for case in cases if case.get("checks") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with (
        before_each_write(assert_scales)
        if request.param == "ordinary"
        else nullcontext()
    ):
        yield {
            name: pool.submit(check, name, session, data_dir) for name in selected_plans
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, name):
    checks[name].result()


def test_only_estimate_and_compaction_plans_lack_reference_sql():
    exact_plans = [
        name
        for name, plan in PLANS.items()
        if plan.run.__module__ != "tillhouse.plans.estimates"
    ]
    assert [name for name in exact_plans if PLANS[name].sql is None] == [
        "warehouse_compaction"
    ]


def test_sorted_plans_return_rows_in_order(spark):
    data_dir = get_data_dir("sf0.001")
    audit_plan = PLANS["sorted_audit_log"]
    assert [
        tuple(row) for row in audit_plan.run(spark, data_dir).collect()
    ] == connect_duckdb(data_dir).sql(audit_plan.sql).fetchall()
    positions = [
        row.sort_position
        for row in PLANS["dq_dashboard"].run(spark, data_dir).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_monthly_report_reads_four_columns_and_shuffles_once(spark):
    plan = get_physical_plan(
        PLANS["monthly_report"].run(spark, get_data_dir("sf0.001"))
    )
    assert (
        "struct<product_id:bigint,sale_date:timestamp_ntz,quantity:int,price:decimal(10,2)>"
        in plan
    )
    assert plan.count("hashpartitioning(") == 1


def test_daily_summary_pushes_down_date_filter(spark):
    plan = get_physical_plan(
        PLANS["daily_sales_summary"].run(spark, get_data_dir("sf0.001"))
    )
    assert "GreaterThanOrEqual(sale_date,2025-06-30T00:00)" in plan
