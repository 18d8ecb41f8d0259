"""Sums over possibly overlapping time intervals, computed without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.lookups import flag_matching
from tillhouse.operators.ordering import TotalOrder


def sum_within_intervals(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    events_df: DataFrame,
    time_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each interval the sums of `measures` over the events in (start, end].

    The rows of `intervals_df` must be distinct. Intervals with a null bound or a non-positive length get zeros.

    Each sum is the running total at the interval's end minus the one at its start, so the cost is independent of
    interval length and overlap. Events in hours that contain no interval bound are pre-aggregated before the shuffle.
    """
    has_positive_length = F.col(start_col) < F.col(end_col)
    signed_bounds = [
        F.struct(
            F.col(bound_col).alias("_moment"),
            F.when(has_positive_length, sign).otherwise(0).alias("_sign"),
        )
        for bound_col, sign in ((start_col, -1), (end_col, 1))
    ]
    bounds_df = intervals_df.select("*", F.inline(F.array(*signed_bounds)))

    valid_events_df = events_df.where(F.col(time_col).isNotNull()).select(
        time_col, *measures, hour_start(time_col).alias("_hour")
    )
    event_sums_df = (
        flag_matching(
            valid_events_df,
            bounds_df.select(hour_start("_moment").alias("_hour")),
            ["_hour"],
            "_near_bound",
        )
        .groupBy(
            F.when(F.col("_near_bound"), F.col(time_col))
            .otherwise(F.col("_hour"))
            .alias("_moment")
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

    # Events have a null `_sign`, so they sort before a bound with the same timestamp.
    timeline = TotalOrder(
        event_sums_df.unionByName(bounds_df, allowMissingColumns=True),
        ["_moment", "_sign"],
        measures,
    )
    return (
        timeline.with_columns(
            **{f"_{name}_so_far": timeline.running_total(name) for name in measures}
        )
        .where(F.col("_sign").isNotNull())
        .groupBy(*intervals_df.columns)
        .agg(
            *[
                sum_or_zero(F.col("_sign") * F.col(f"_{name}_so_far")).alias(name)
                for name in measures
            ]
        )
    )
