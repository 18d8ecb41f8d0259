"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.values import ColumnOrName
from tillhouse.scratch import materialize


def partition_by_range(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows into balanced range partitions, adding `_range` and a unique `_id` that both increase in sort order.

    The result is materialized because the partition bounds are sampled and would differ if recomputed.
    If `num_partitions` is omitted, Spark chooses the partition count.
    """
    # The source partition ID breaks ties, so a large group of equal rows can be split across range partitions.
    with_source_df = df.withColumn("_source", F.spark_partition_id())
    range_keys = [*order_by, "_source"]
    partitioned_df = (
        with_source_df.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else with_source_df.repartitionByRange(*range_keys)
    )
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    return materialize(
        partitioned_df.drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )


class TotalOrder:
    """A globally ordered table. `measures` names the integer or decimal columns to sum.

    Each range partition is numbered and summed independently, then offset by the preceding partitions. Only one summary
    row per partition is collected to the driver.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        measures: Sequence[str] = (),
    ):
        self._columns = df.columns
        self._rows = partition_by_range(df, order_by)
        stats = [F.count("*").alias("_size"), F.min("_id").alias("_first_id")]
        sums = [sum_or_zero(name).alias(name) for name in measures]
        self._summaries = {
            row["_range"]: row
            for row in self._rows.groupBy("_range").agg(*stats, *sums).collect()
        }

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the original rows with additional columns, which may use `position` and `running_total`."""
        return self._rows.select(
            *self._columns, *[value.alias(name) for name, value in columns.items()]
        )

    def position(self, start: int = 1) -> Column:
        """Return the global row number, counting consecutively from `start`."""
        first_positions = accumulate(self._per_range("_size"), initial=start)
        offsets = [
            position - first_id
            for position, first_id in zip(first_positions, self._per_range("_first_id"))
        ]
        return F.col("_id") + self._of_own_range(offsets)

    def running_total(self, measure: str) -> Column:
        """Return the cumulative sum of `measure` up to and including the current row."""
        window = (
            Window.partitionBy("_range")
            .orderBy("_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offsets = list(accumulate(self._per_range(measure), initial=0))
        return F.coalesce(F.sum(measure).over(window), F.lit(0)) + self._of_own_range(
            offsets
        )

    def total(self, measure: str) -> int | Decimal:
        return sum(self._per_range(measure))

    def _per_range(self, column: str) -> list[int | Decimal]:
        range_ids = range(max(self._summaries, default=0) + 1)
        return [
            self._summaries[range_id][column] if range_id in self._summaries else 0
            for range_id in range_ids
        ]

    @staticmethod
    def _of_own_range(values: Sequence[int | Decimal]) -> Column:
        return F.expr(
            f"array({', '.join(format(Decimal(value), 'f') for value in values)})[_range]"
        )


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Add a global row number in the given order, counting consecutively from `start`."""
    total_order = TotalOrder(df, order_by)
    return total_order.with_columns(**{output_col: total_order.position(start)})
