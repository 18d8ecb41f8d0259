"""Compare time series operators with pure Python reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_COALESCING,
    sort_rows,
    max_partition_fraction,
    collect_rows,
    settings,
    table,
)
from tillhouse.operators.intervals import sum_within_intervals
from tillhouse.operators.sequences import Series, group_runs, with_next_value

START = datetime(2024, 3, 9)
SERIES = Series(("key",), "time", tiebreak=("id",))
EVENT_SCHEMA = "key int, time timestamp_ntz, id int, value int"


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, NO_COALESCING):
        yield


def make_events(count):
    """Generate sorted events, about half with key 0. Tied timestamps and mostly null values make runs span partitions."""
    rng = random.Random(count)
    return sorted(
        (
            rng.choice([0, rng.randrange(1, 2 + count // 100)]),
            START + timedelta(minutes=20 * rng.randrange(count // 4)),
            event_id,
            event_id if rng.random() < 0.03 else None,
        )
        for event_id in range(count)
    )


def add_next_values(events):
    """Pair each event with the next event that has the same key and a non-null value. Input must be sorted."""
    next_event_by_key, result = {}, []
    for event in reversed(events):
        result.append((event, next_event_by_key.get(event[0])))
        if event[3] is not None:
            next_event_by_key[event[0]] = event
    return result[::-1]


@pytest.mark.parametrize("count", [200, 12_000], ids=["small", "with a hot series"])
def test_next_value(spark, count):
    events = make_events(count)
    expected = [
        (*event, next_event and next_event[3])
        for event, next_event in add_next_values(events)
    ]
    assert (
        collect_rows(
            with_next_value(
                table(spark, EVENT_SCHEMA, events), SERIES, "next", F.col("value")
            )
        )
        == expected
    )


def test_hot_key_is_split_across_partitions_even_with_identical_timestamps(spark):
    events_df = table(
        spark,
        EVENT_SCHEMA,
        [(key, START, *rest) for key, _, *rest in make_events(12_000)],
    )
    assert (
        max_partition_fraction(
            with_next_value(events_df, SERIES, "next", F.col("value"))
        )
        < 0.25
    )


def test_runs_span_range_partitions_of_hot_key(spark):
    events = make_events(12_000)
    gaps = [
        (event[0], next_event)
        for event, next_event in add_next_values(events)
        if event[3] is None
    ]
    expected = [
        (key, next_event and next_event[1], len(list(run)))
        for (key, next_event), run in groupby(gaps)
    ]
    runs_df = group_runs(
        table(spark, EVENT_SCHEMA, events), SERIES, F.col("value").isNull(), "ended"
    ).count()
    assert collect_rows(runs_df, "key", "ended", "count") == sort_rows(expected)


def test_totals_within_overlapping_reversed_and_open_intervals(spark):
    rng = random.Random(0)
    timestamps = [None, *[START + timedelta(minutes=20 * n) for n in range(300)]]
    events = [
        (rng.choice(timestamps), rng.choice([None, -2, 1, 5])) for _ in range(1000)
    ]
    intervals = [
        (n, rng.choice(timestamps[::8]), rng.choice(timestamps[::8]))
        for n in range(120)
    ]
    expected = [
        (
            n,
            start,
            end,
            sum(
                value or 0
                for time, value in events
                if start and end and time and start < time <= end
            ),
        )
        for n, start, end in intervals
    ]
    intervals_df = table(
        spark, "n int, start timestamp_ntz, end timestamp_ntz", intervals
    )
    totals_df = sum_within_intervals(
        intervals_df,
        "start",
        "end",
        table(spark, "t timestamp_ntz, v int", events),
        "t",
        ["v"],
    )
    assert collect_rows(totals_df) == expected
