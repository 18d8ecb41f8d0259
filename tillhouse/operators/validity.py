"""Operators for SCD Type 2 validity ranges, which may have gaps, overlaps and null dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import holds, literal, indicator
from tillhouse.operators.skew import repartition_by_keys


def get_current_value(
    versions: DataFrame, key: str, column_name: str, value: Column | None = None
) -> DataFrame:
    """Return one row per key with the maximum non-null value of its current versions, or null if there is none.

    `value` is the expression to aggregate and defaults to the column `column_name`.
    """
    value = F.col(column_name) if value is None else value
    return versions.groupBy(key).agg(
        F.max(F.when(F.col("is_current"), value)).alias(column_name)
    )


def with_value_as_of(
    df: DataFrame, date_column: str, versions: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Add the point-in-time value of `attribute` for each row's key and date, or null if no version was valid then.

    A null bound makes a range open-ended. Overlaps resolve to the latest effective date, with ties broken by the
    maximum value. `df` should have one row per key and date. It is unioned with the attribute's change points and
    forward-filled in date order, which avoids a range join against the versions.
    """
    timeline = _build_timeline(versions, key, attribute).withColumnRenamed(
        "_day", date_column
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_column, F.col("_valid").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_keys(df.unionByName(timeline, allowMissingColumns=True), [key])
        .withColumn(attribute, F.last("_valid", ignorenulls=True).over(window)["value"])
        .where(F.col("_valid").isNull())
        .drop("_valid")
    )


def find_history_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return the keys with a gap, an overlap, a null effective date, or a current version count other than one.

    Each version contributes +1 on its effective date and -1 on its expiration date. These deltas are pre-aggregated
    by key and date before the window is applied. Their running total is the number of versions valid from each date.
    """
    start = F.col("effective_date")
    end = F.col("expiration_date")
    non_empty_flag = indicator(start.isNotNull() & (end.isNull() | (start < end)))
    is_start = F.col("_bound") == 0
    deltas = (
        versions.select("*", F.posexplode(F.array(start, end)).alias("_bound", "day"))
        .groupBy(key, "day")
        .agg(
            F.sum(F.when(is_start, non_empty_flag).otherwise(-non_empty_flag)).alias(
                "step"
            ),
            F.count_if(is_start).alias("versions"),
            F.count_if(is_start & F.col("is_current")).alias("current_versions"),
            F.count_if(is_start & start.isNull()).alias("undated_versions"),
        )
    )
    valid_count = F.sum("step").over(
        Window.partitionBy(key).orderBy(F.asc_nulls_last("day"))
    )
    is_coverage_start = (F.col("step") > 0) & (F.col("valid") == F.col("step"))
    key_stats = (
        deltas.withColumn("valid", valid_count)
        .groupBy(key)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("versions", "current_versions", "undated_versions")
            ],
            (F.count_if(is_coverage_start) > 1).alias("has_gap"),
            holds(F.max("valid") > 1).alias("has_overlap"),
        )
    )
    return key_stats.where(
        "has_gap OR has_overlap OR undated_versions > 0 OR current_versions <> 1"
    )


def _build_timeline(versions: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return one row per key and range boundary date, with the value in effect from that date.

    Boundary dates are ranked per key, and each range is a candidate for every rank it spans (only one, unless it
    overlaps other ranges). The end is exclusive, so its rank is emitted without a candidate and gaps get a null value.
    """
    ranges = _distinct_ranges(versions, key, attribute)
    ranked_ranges = (
        ranges.withColumn("_day", F.explode(F.array("start", "end")))
        .withColumn(
            "_number",
            F.dense_rank().over(
                Window.partitionBy(key).orderBy(F.asc_nulls_last("_day"))
            ),
        )
        .groupBy(*ranges.columns)
        .agg(F.min("_number").alias("_first"), F.max("_number").alias("_last"))
    )
    is_start = F.col("_number") == F.col("_first")
    is_end = F.col("_number") == F.col("_last")
    latest_version = F.max(F.when(~is_end, F.struct("effective_date", "value")))
    return (
        ranked_ranges.withColumn("_number", F.explode(F.sequence("_first", "_last")))
        .groupBy(key, "_number")
        .agg(
            F.max(F.when(is_start, F.col("start")).when(is_end, F.col("end"))).alias(
                "_day"
            ),
            F.struct(latest_version["value"].alias("value")).alias("_valid"),
        )
        .where(F.col("_day").isNotNull())
        .drop("_number")
    )


def _distinct_ranges(versions: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return the deduplicated, non-empty candidate ranges, each with its maximum attribute value.

    Versions that share an expiration date are truncated at the next one's effective date. Each day is then covered
    at most once per expiration date, so the work per key is bounded by distinct dates rather than by version count.
    """
    start = F.coalesce("effective_date", literal(date.min))
    next_start = F.lead("effective_date").over(
        Window.partitionBy(key, "expiration_date").orderBy("effective_date")
    )
    return (
        versions.where(
            F.col("expiration_date").isNull() | (start < F.col("expiration_date"))
        )
        .groupBy(key, "effective_date", "expiration_date")
        .agg(F.max(attribute).alias("value"))
        .withColumns({"start": start, "end": F.coalesce(next_start, "expiration_date")})
        .drop("expiration_date")
    )
