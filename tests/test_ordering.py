from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import NO_COALESCING, collect_rows, settings, table
from tillhouse.operators.ordering import TotalOrder, number_rows
from tillhouse.operators.picking import earliest_per_key, latest_per_key, top_per_key


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, NO_COALESCING):
        yield


@pytest.mark.parametrize("files", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, files):
    values = [None, None, *[n * 37 % 101 for n in range(300)]]
    df = table(spark, "value int", [(value,) for value in values]).repartition(files)
    expected = [None, None, *sorted(values[2:])]
    assert collect_rows(
        number_rows(df, "n", ["value"], start=10), "n", "value"
    ) == list(enumerate(expected, start=10))


def test_identical_sort_keys_are_split_across_range_partitions(spark):
    numbered_df = number_rows(
        spark.range(4000, numPartitions=16).selectExpr("id DIV 9999 AS value"),
        "n",
        ["value"],
    )
    assert collect_rows(numbered_df, "n") == [(n,) for n in range(1, 4001)]
    assert len(numbered_df.inputFiles()) > 4


def test_running_totals_span_partitions_and_skip_nulls(spark):
    amounts = [
        None if n % 7 == 0 else Decimal(n * 13 % 50 - 20) / 4 for n in range(200)
    ]
    order = TotalOrder(
        table(spark, "n int, amount decimal(20,2)", enumerate(amounts)),
        [F.desc("n")],
        ["amount"],
    )
    result_df = order.with_columns(
        position=order.position(), so_far=order.running_total("amount")
    )
    expected = list(accumulate(amount or 0 for amount in reversed(amounts)))
    assert collect_rows(result_df, "position", "so_far") == list(
        enumerate(expected, start=1)
    )
    assert order.total("amount") == expected[-1]


def test_per_key_selection_breaks_ties_on_remaining_columns_with_nulls_lowest(spark):
    df = table(
        spark,
        "k int, v string, t int",
        [(1, "b", 2), (1, None, 2), (1, "a", 2), (None, "z", None)],
    )
    assert collect_rows(latest_per_key(df, ["k"], ["t"])) == [
        (None, "z", None),
        (1, "b", 2),
    ]
    assert collect_rows(earliest_per_key(df, ["k"], ["t"])) == [
        (None, "z", None),
        (1, None, 2),
    ]
    assert collect_rows(
        top_per_key(df, ["k"], [F.desc("v")], 2, "rank"), "v", "rank"
    ) == [("a", 2), ("b", 1), ("z", 1)]
