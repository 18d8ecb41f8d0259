"""SCD Type 2 history corrections: inserting late-arriving changes and repairing gaps and overlaps.

Both deduplicate to one row per member and day before collecting or sorting, which limits skew from hot keys.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import holds, literal
from tillhouse.operators.history import ScdHistory, ScdSpec
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.picking import latest_per_key

_VALIDITY_COLUMNS = ("effective_date", "expiration_date", "is_current")
_MAX_DAY_NUMBER = 2**31 - 1


def insert_late_changes(
    versions_df: DataFrame, changes_df: DataFrame, tracking: ScdSpec
) -> DataFrame:
    """Apply late-arriving changes as of their `change_date`, oldest first, using the latest arrival per member and day.

    Each version that covers the date and differs from the change is expired on that date. The new version takes the
    changed attributes and inherits the other columns, including the original expiration date. A version that became
    effective on that same date is replaced. Later versions are unchanged.
    """
    key = tracking.key
    attributes = tracking.attributes
    daily_df = latest_per_key(
        changes_df.dropna(subset=[key, "change_date"]),
        [key, "change_date"],
        [tracking.arrival],
    )
    change_struct = F.struct(F.col("change_date").alias("effective_date"), *attributes)
    changes_by_key_df = daily_df.groupBy(key).agg(
        F.sort_array(F.collect_list(change_struct)).alias("_reports")
    )
    changes_in_range = F.filter(
        "_reports", lambda change: _covers(_validity_range(), change.effective_date)
    )
    states = ScdHistory(versions_df, tracking).changes_among(
        F.struct("effective_date", *attributes), changes_in_range
    )
    split_df = lookup_join(versions_df, changes_by_key_df, [key]).withColumn(
        "_states", states
    )
    split_df = split_df.select(
        "*", F.posexplode_outer("_states").alias("_number", "_state")
    )
    next_effective_date = F.get("_states", F.col("_number") + 1).effective_date
    assignments = {
        **{name: F.col("_state")[name] for name in ("effective_date", *attributes)},
        "expiration_date": F.coalesce(next_effective_date, "expiration_date"),
        "is_current": F.when(
            next_effective_date.isNull(), F.col("is_current")
        ).otherwise(False),
    }
    return (
        split_df.where(~holds(next_effective_date == F.col("_state").effective_date))
        .withColumns(assignments)
        .select(*versions_df.columns)
    )


def find_unmatched_changes(
    versions_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return changes with a null key or `change_date`, or with a date that no version of the member covers."""
    ranges_df = versions_df.select(key, _validity_range().alias("span"))
    longest_ranges_df = ranges_df.groupBy(key, "span.start").agg(
        F.max("span").alias("span")
    )
    ranges_by_key_df = longest_ranges_df.groupBy(key).agg(
        F.collect_list("span").alias("_spans")
    )
    is_covered = F.exists(
        "_spans", lambda validity_range: _covers(validity_range, F.col("change_date"))
    )
    return (
        lookup_join(changes_df, ranges_by_key_df, [key])
        .where(~holds(is_covered))
        .drop("_spans")
    )


def repair_history(
    versions_df: DataFrame, key: str, default_effective_date: date
) -> DataFrame:
    """Rebuild each member's history as contiguous, dated versions ending in a current one. The repair is idempotent.

    A null effective date is filled with the member's preceding expiration date, or else `default_effective_date`.
    Versions that start after the latest current version are dropped. Versions with the same effective date are
    deduplicated, preferring the current one, then the latest expiration date, then the greatest attribute values.
    """
    with_end_df = versions_df.withColumn("_end", _validity_range().end)
    previous_end = (
        F.lag("expiration_date")
        .over(Window.partitionBy(key).orderBy("_end"))
        .alias("_previous_end")
    )
    previous_ends_df = (
        with_end_df.select(key, "_end", "expiration_date")
        .distinct()
        .select(key, "_end", previous_end)
    )
    dated_df = lookup_join(with_end_df, previous_ends_df, [key, "_end"]).select(
        key,
        F.coalesce(
            "effective_date", "_previous_end", literal(default_effective_date)
        ).alias("effective_date"),
        holds("is_current").alias("_was_current"),
        "_end",
        *[
            name
            for name in versions_df.columns
            if name not in (key, *_VALIDITY_COLUMNS)
        ],
    )
    daily_df = latest_per_key(
        dated_df, [key, "effective_date"], ["_was_current", "_end"]
    )
    latest_current_date = F.max(
        F.when(F.col("_was_current"), F.col("effective_date"))
    ).over(Window.partitionBy(key))
    valid_df = daily_df.withColumn("_newest", latest_current_date).where(
        "_newest IS NULL OR effective_date <= _newest"
    )
    next_effective_date = F.lead("effective_date").over(
        Window.partitionBy(key).orderBy("effective_date")
    )
    repaired_df = valid_df.withColumns(
        {
            "expiration_date": next_effective_date,
            "is_current": next_effective_date.isNull(),
        }
    )
    return repaired_df.select(*versions_df.columns)


def _validity_range() -> Column:
    """Return a version's validity as a half-open range of epoch days. A null bound is treated as unbounded."""
    start = F.unix_date("effective_date")
    end = F.unix_date("expiration_date")
    return F.struct(
        F.coalesce(start, F.lit(-_MAX_DAY_NUMBER)).alias("start"),
        F.coalesce(end, F.lit(_MAX_DAY_NUMBER)).alias("end"),
    )


def _covers(validity_range: Column, day: Column) -> Column:
    return (validity_range.start <= F.unix_date(day)) & (
        F.unix_date(day) < validity_range.end
    )
