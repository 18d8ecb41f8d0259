"""Lookahead operations on per-key event series that may be too large to sort in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import partition_by_range
from tillhouse.operators.skew import (
    detect_hot_keys,
    repartition_by_keys,
    estimate_partition_count,
)


@dataclass(frozen=True)
class Series:
    """Events with the same `keys`, ordered by the non-null column `time` and then by `tiebreak`.

    If ties are still possible, the aggregate expressions in `merge_ties` combine tied events into one.
    """

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()
    merge_ties: Sequence[Column] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.tiebreak)

    def without_ties(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(*self.keys, *self.order).agg(*self.merge_ties)
            if self.merge_ties
            else events_df
        )


def with_next_value(
    events_df: DataFrame,
    series: Series,
    output_col: str,
    value: Column,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a column with the first non-null `value` among the later events of the same series.

    Non-skewed series need one shuffle. Series with hot keys have their ties aggregated before any shuffle and are then
    range-partitioned. In both cases, more events increase the number of tasks rather than their size.

    `postprocess` is a transformation that must handle each series independently. It runs before the skewed and
    non-skewed results are unioned, so grouping within a series does not reshuffle the non-skewed ones.
    """
    is_hot_key = detect_hot_keys(
        events_df, series.keys, estimate_partition_count(events_df)
    )
    if is_hot_key is None:
        return postprocess(_with_next_by_window(events_df, series, output_col, value))
    non_skewed_df = postprocess(
        _with_next_by_window(events_df.where(~is_hot_key), series, output_col, value)
    )
    return non_skewed_df.unionByName(
        postprocess(
            _with_next_by_range(events_df.where(is_hot_key), series, output_col, value)
        )
    )


def group_runs(
    events_df: DataFrame, series: Series, condition: Column, ended_at: str
) -> GroupedData:
    """Group each run of consecutive events that satisfy `condition` for aggregation (gaps and islands).

    The grouping columns include the series keys and `ended_at`: the time of the event that ended the run, or null.
    """
    runs_df = with_next_value(
        events_df, series, "_breaker", F.when(~condition, F.struct(*series.order))
    ).where(condition)
    return runs_df.groupBy(
        *series.keys, "_breaker", F.col("_breaker")[series.time].alias(ended_at)
    )


def _with_next_by_window(
    events_df: DataFrame, series: Series, output_col: str, value: Column
) -> DataFrame:
    partitioned_df = series.without_ties(repartition_by_keys(events_df, series.keys))
    return partitioned_df.withColumn(
        output_col, _next_non_null(value, series.keys, series.order)
    )


def _with_next_by_range(
    events_df: DataFrame, series: Series, output_col: str, value: Column
) -> DataFrame:
    """Look ahead within range partitions, ending each with a sentinel row holding the next non-null value after it.

    For each series, a task then processes at most one range partition or one summary row per partition.
    """
    order_by = [*series.keys, *series.order]
    partitioned_df = partition_by_range(
        series.without_ties(events_df), order_by, estimate_partition_count(events_df)
    ).withColumn("_value", value)
    sentinels_df = (
        partitioned_df.groupBy(*series.keys, "_range")
        .agg(
            F.min_by("_value", F.when(F.col("_value").isNotNull(), F.col("_id"))).alias(
                "_value"
            )
        )
        .withColumn("_value", _next_non_null(F.col("_value"), series.keys, ["_range"]))
    )
    return (
        repartition_by_keys(
            partitioned_df.unionByName(sentinels_df, allowMissingColumns=True),
            [*series.keys, "_range"],
        )
        .withColumn(
            output_col,
            _next_non_null(F.col("_value"), [*series.keys, "_range"], ["_id"]),
        )
        .where(F.col("_id").isNotNull())
        .drop("_range", "_id", "_value")
    )


def _next_non_null(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the next non-null `value`, with nulls in `order_by` sorted last.

    The window is reversed because a shrinking frame takes quadratic time.
    """
    reversed_window = Window.partitionBy(*partition_by).orderBy(
        *[F.desc_nulls_first(column) for column in order_by]
    )
    return F.last(value, ignorenulls=True).over(
        reversed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
