"""Size estimation and skew detection used to choose how joins and windows are partitioned."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLED_SHARE = 0.01
# Keys with fewer sampled rows, or in smaller tables, than these thresholds can't cause a straggler task.
_MIN_SAMPLED_ROWS = 10
_MIN_TABLE_BYTES = 128 * 1024
_STORED_BYTES_PER_TASK = 4 * 1024 * 1024
# In a sort or a hash table, rows take roughly 20x their Parquet size.
_HELD_BYTES_PER_TASK = 8 * 1024 * 1024


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and assumes no filter or aggregation removes rows."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(table: DataFrame) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if the session allows no broadcasts."""
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_size_in_bytes(table) <= get_broadcast_threshold(table)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_write(df: DataFrame, source: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, or more if the on-disk size of `source` requires it.

    Otherwise, small-file overhead would dominate a loop of small steps wherever AQE doesn't coalesce the partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(
            max(num_cores, estimate_size_in_bytes(source) // _STORED_BYTES_PER_TASK),
            2**31 - 1,
        )
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate the number of partitions needed to keep each at a fixed target size.

    Returns None if one partition per core is enough or the size is unknown, leaving the choice to Spark.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return None
    # Cap at the input size: the optimizer estimates a join as the product of its sides, which overstates a lookup.
    num_partitions = math.ceil(
        min(estimate_size_in_bytes(df), input_bytes) / _HELD_BYTES_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by `keys` for a window or fine-grained aggregation, scaling the partition count with data size.

    AQE never splits such a shuffle, and it coalesces by compressed size, which is a poor indicator of memory use.
    """
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column | None:
    """Return a predicate matching keys with enough rows to fill half a shuffle partition, or None if there are none.

    Frequencies are estimated from a sample of the key columns, and at most two keys per shuffle partition can qualify.
    The predicate only affects partitioning: false positives and false negatives never change query results.

    `num_partitions` is the shuffle's partition count, for cases where it may exceed the session setting.
    """
    if estimate_size_in_bytes(df) < _MIN_TABLE_BYTES:
        return None
    # The cast keeps the hash consistent when the predicate is applied to a table with wider or narrower key types.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    sample_df = df.select(*keys).sample(_SAMPLED_SHARE, seed=0)
    counts, _ = find_heavy_hitters(
        sample_df.select(key_hash),
        min_share=0.5 / max(num_partitions or 0, get_shuffle_partitions(df)),
    )
    hot_key_hashes = [
        value for value, count in counts.items() if count >= _MIN_SAMPLED_ROWS
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def find_heavy_hitters(
    values: DataFrame, min_share: float
) -> tuple[dict[int, int], int]:
    """Return the counts of values found in at least `min_share` of the rows, and the total row count.

    `values` must have a single column with no nulls. At most 1 / `min_share` values can qualify, which bounds the
    number of rows collected to the driver.
    """
    sorted_counts_df = (
        values.toDF("value").rollup("value").count().orderBy(F.desc("count"))
    )
    counts = dict(sorted_counts_df.take(math.ceil(1 / min_share) + 1))
    total_rows = counts.pop(None, 0)
    return {
        value: count
        for value, count in counts.items()
        if count / total_rows >= min_share
    }, total_rows
