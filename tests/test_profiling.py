"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    get_data_dir,
    connect_duckdb,
    sort_rows,
    collect_rows,
    table,
    write_inputs,
)
from tillhouse.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_frequent_keys,
)
from tillhouse.plans import estimates


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "ordinary":
        return get_data_dir("sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), **generate_edge_case_tables(seed=2)
    )


def run_reference_query(data_dir, sql):
    return sort_rows(connect_duckdb(data_dir).sql(sql).fetchall())


def test_monthly_customers(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT date_trunc('month', sale_date)::DATE AS month, store_id, count(*), count(DISTINCT customer_id)
        FROM stg_sales WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY month, ROLLUP (store_id)""",
    )
    estimated = collect_rows(estimates.approx_monthly_customers(spark, data_dir))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1)) for row in expected
    ]


def test_key_profile(spark, data_dir):
    profiles = collect_rows(estimates.approx_key_uniqueness(spark, data_dir))
    assert len(profiles) == 5
    for table_name, column, null_count, non_null_count, distinct_count in profiles:
        normalized_key = f"lower(rtrim({column}::TEXT, ' '))"
        [expected] = run_reference_query(
            data_dir,
            f"SELECT count(*), count({column}), count(DISTINCT {normalized_key}) FROM {table_name}",
        )
        assert (null_count + non_null_count, non_null_count, distinct_count) == (
            *expected[:2],
            pytest.approx(expected[2], rel=0.03),
        )
        assert distinct_count <= non_null_count


def test_lag_quantiles(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT store_id, list(lag ORDER BY lag)
        FROM (SELECT store_id, floor((epoch_us(load_date) - epoch_us(sale_date)) / 1e6)::BIGINT AS lag FROM stg_sales)
        WHERE lag IS NOT NULL GROUP BY store_id""",
    )
    estimated = collect_rows(estimates.approx_load_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (store_id, len(lags), lags[-1]) for store_id, lags in expected
    ]
    for row, (_, lags) in zip(estimated, expected):
        for quantile, lag in zip((0.5, 0.95, 0.99), row[3:]):
            assert lag in lags
            assert bisect_left(lags, lag) <= (quantile + 0.001) * len(lags) + 1
            assert bisect_right(lags, lag) >= (quantile - 0.001) * len(lags) - 1


def test_best_sellers(spark, data_dir):
    assert collect_rows(
        estimates.approx_best_sellers(spark, data_dir)
    ) == run_reference_query(
        data_dir,
        """SELECT product_id, count(*) AS sold, sum(sold) OVER () AS total FROM stg_sales
        WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY sold * 2000 >= total""",
    )


def test_frequent_keys_threshold_is_inclusive(spark):
    keys = [*[1] * 70, *[2] * 69, *[3] * 400, *range(100, 561)]
    df = table(spark, "key bigint", [(key,) for key in (*keys, None)])
    expected = sorted(
        (key, count, 1000) for key, count in Counter(keys).items() if count >= 70
    )
    assert collect_rows(find_frequent_keys(df, "key", 0.07)) == expected


def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark):
    values_df = spark.range(50_000, numPartitions=1)
    variants = (
        values_df,
        values_df.selectExpr("49999 - id AS id"),
        values_df.union(values_df).repartition(5),
    )
    assert (
        len(
            {
                df.agg(distinct_estimate(distinct_sketch("id"))).first()[0]
                for df in variants
            }
        )
        == 1
    )
