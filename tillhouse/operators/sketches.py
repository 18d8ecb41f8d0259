"""Fixed-size data sketches for distinct counts and frequent keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName, as_column
from tillhouse.operators.skew import find_heavy_hitters

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
_HASH_STAGES = 2
# Per stage, at most one in this many buckets can reach the frequency threshold.
_BUCKETS_PER_FREQUENT_KEY = 4


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch, which `F.hll_union_agg` can combine with others."""
    column = as_column(column)
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Return the estimated distinct count, which depends only on the set of values.

    A newly built sketch also depends on insertion order; a union with itself removes that dependence.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys found in at least `min_share` of the rows with a non-null key, with `key_rows` and `total_rows`.

    This is a multistage filter (Fang et al., "Computing Iceberg Queries Efficiently", 1998). The first pass counts
    rows in a fixed number of hash buckets. Every bucket of a frequent key reaches the threshold, so the second pass
    only counts keys whose buckets all do. There are no false negatives, and the counts are exact.
    """
    num_buckets = math.ceil(_BUCKETS_PER_FREQUENT_KEY / min_share)
    bucket_cols = {
        f"_bucket_{stage}": F.pmod(F.xxhash64(F.lit(stage), key), F.lit(num_buckets))
        + stage * num_buckets
        for stage in range(_HASH_STAGES)
    }
    hashed_df = df.select(key).where(F.col(key).isNotNull()).withColumns(bucket_cols)
    heavy_buckets, total_entries = find_heavy_hitters(
        hashed_df.select(F.explode(F.array(*bucket_cols))), min_share / _HASH_STAGES
    )
    total_rows = total_entries // _HASH_STAGES

    heavy_buckets_sql = ", ".join(map(str, heavy_buckets)) or "NULL"
    return (
        hashed_df.where(
            " AND ".join(
                f"{bucket_col} IN ({heavy_buckets_sql})" for bucket_col in bucket_cols
            )
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("key_rows"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(F.col("key_rows") / F.col("total_rows") >= min_share)
    )
