"""Deduplication and top-N selection per key. Rows are pruned before the shuffle, which limits skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Ties go to the greatest remaining columns, nulls lowest."""
    return _select_row_per_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` per key. Ties go to the smallest remaining columns, nulls lowest."""
    return _select_row_per_key(df, keys, order_by, F.min)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    remaining_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *remaining_cols)).alias("_picked")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )
