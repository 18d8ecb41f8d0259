"""SQL-style updates, expressed as transformations that return the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import holds
from tillhouse.operators.lookups import lookup_join


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows that satisfy `condition`. All assignments are evaluated against the original row values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column,
    flag_col: str,
) -> DataFrame:
    """Update target rows that satisfy `condition` and match a source row, marking them in `flag_col`.

    `source_df` must be unique on the join key so that the row count is preserved. Assignments may reference its other
    columns, but `condition` may not, because rows that don't satisfy it bypass the join.
    """
    joined_df = lookup_join(
        target_df.where(condition), source_df.withColumn(flag_col, F.lit(True)), on
    ).withColumn(flag_col, holds(flag_col))
    updated_df = update_where(joined_df, assignments, F.col(flag_col)).select(
        *target_df.columns, flag_col
    )
    return (
        target_df.where(~holds(condition))
        .withColumn(flag_col, F.lit(False))
        .unionByName(updated_df)
    )
