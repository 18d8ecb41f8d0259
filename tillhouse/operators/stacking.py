"""Helpers for unioning DataFrames that have the same columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source in a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")
