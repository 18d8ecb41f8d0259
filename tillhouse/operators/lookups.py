"""Skew-aware joins to lookup tables that may be too large to broadcast.

Each join broadcasts the lookup table if it fits. Otherwise, rows that will be summed are pre-aggregated before the
shuffle, membership tests broadcast the keys missing from the lookup table, and hot keys are salted as a last resort.
Adaptive query execution (AQE) alone is not enough: it does not optimize a skewed join when one side comes directly
from an aggregation, as a lookup table usually does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import holds
from tillhouse.operators.constraints import find_orphan_keys
from tillhouse.operators.skew import (
    get_broadcast_threshold,
    fits_broadcast,
    detect_hot_keys,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)
from tillhouse.scratch import materialize

_FILTERING_JOINS = ("left_semi", "left_anti")
_SALTS_PER_PARTITION = 4
# Broadcasting a batch's keys to avoid shuffling a table is only worthwhile if the table is this many times larger.
_MIN_TABLE_TO_BATCH_RATIO = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed join keys in `df`.

    The column order of `df` is preserved. Filter and project `df` first: neither is pushed down through a salted join.
    """
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), list(on), how)
    elif (is_hot_key := detect_hot_keys(df, on)) is None:
        joined_df = df.join(
            _deduplicate_for_filtering_join(lookup_df, how), list(on), how
        )
    else:
        joined_df = _salted_join(
            df, _deduplicate_for_filtering_join(lookup_df, how), on, how, is_hot_key
        )
    return _restore_column_order(df, joined_df)


def lookup_join_for_sums(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    measures: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table, pre-aggregating `df` if a broadcast isn't possible. Only use the result to sum `measures`.

    The other columns should be coarse-grained, such as day or store, because they bound the row count per join key.
    """
    if fits_broadcast(lookup_df):
        return _restore_column_order(df, df.join(F.broadcast(lookup_df), list(on), how))
    group_cols = [name for name in df.columns if name not in measures]
    aggregated_df = df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return _restore_column_order(
        df,
        aggregated_df.join(
            _deduplicate_for_filtering_join(lookup_df, how), list(on), how
        ),
    )


def distinct_keys_with_flag(
    lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Return the distinct join keys with `flag_col` set to true. After a left join, it is null for unmatched rows."""
    return lookup_df.select(*on).distinct().withColumn(flag_col, F.lit(True))


def semi_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `lookup_df`. Duplicate lookup keys cause no fan-out; null keys are dropped."""
    if (flagged_df := _flag_by_absent_keys(df, lookup_df, on, "_found")) is not None:
        return flagged_df.where("_found").drop("_found")
    return lookup_join(df, lookup_df.select(*on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows that `semi_join` drops, including those with a null key."""
    if (flagged_df := _flag_by_absent_keys(df, lookup_df, on, "_found")) is not None:
        return flagged_df.where("NOT _found").drop("_found")
    return lookup_join(df, lookup_df.select(*on), on, "left_anti")


def flag_matching(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `lookup_df`."""
    if (flagged_df := _flag_by_absent_keys(df, lookup_df, on, flag_col)) is not None:
        return flagged_df
    return lookup_join(
        df, distinct_keys_with_flag(lookup_df, on, flag_col), on
    ).withColumn(flag_col, holds(flag_col))


def not_in(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Apply SQL's `key NOT IN (SELECT key FROM lookup_df)`, which Spark natively supports only as a broadcast join.

    An empty lookup table keeps every row. Otherwise null keys are dropped, and a null lookup key empties the result.
    """
    row_count, non_null_count = lookup_df.agg(F.count("*"), F.count(key)).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.where(F.lit(False))
    return anti_join(df.where(F.col(key).isNotNull()), lookup_df, [key])


def broadcast_keys_if_small(
    batch_df: DataFrame, table_df: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Return the batch's keys with a broadcast hint if they fit and are small relative to `table_df`, else None."""
    keys_df = batch_df.select(*on)
    should_broadcast = fits_broadcast(keys_df) and estimate_size_in_bytes(
        keys_df
    ) * _MIN_TABLE_TO_BATCH_RATIO <= estimate_size_in_bytes(table_df)
    return F.broadcast(keys_df) if should_broadcast else None


def prefilter_by_batch(
    batch_df: DataFrame, table_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `table_df` to the batch's keys before any shuffle if the batch is small; otherwise return it unchanged."""
    keys_df = broadcast_keys_if_small(batch_df, table_df, on)
    return (
        table_df if keys_df is None else table_df.join(keys_df, list(on), "left_semi")
    )


def _flag_by_absent_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame | None:
    """Test membership in a lookup table that is too large to broadcast by broadcasting the keys missing from it.

    There are usually few, and finding them shuffles only distinct keys. Returns None if this strategy doesn't apply.
    """
    keys_df = lookup_df.select(*on)
    if fits_broadcast(keys_df) or get_broadcast_threshold(keys_df) < 0:
        return None
    missing_keys_df = materialize(find_orphan_keys(df, keys_df, on).select(*on))
    if not fits_broadcast(missing_keys_df):
        return None
    is_matched = F.expr(
        " AND ".join(["_absent IS NULL", *[f"{key} IS NOT NULL" for key in on]])
    )
    return lookup_join(
        df, missing_keys_df.withColumn("_absent", F.lit(True)), on
    ).select(*df.columns, is_matched.alias(flag_col))


def _restore_column_order(df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Restore the column order of `df` after a join has moved the join keys to the front."""
    return joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))


def _deduplicate_for_filtering_join(lookup_df: DataFrame, how: str) -> DataFrame:
    """Deduplicate for semi and anti joins, which need each key only once. This also removes lookup-side skew."""
    return lookup_df.distinct() if how in _FILTERING_JOINS else lookup_df


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, is_hot_key: Column
) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    # The salt is deterministic across task retries. Including the partition ID spreads out duplicate rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    salted_df = df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", F.explode(all_salts))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
