"""Data quality monitoring over time and across stores."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date
from tillhouse.functions.numbers import percentage, threshold_status
from tillhouse.functions.text import fold
from tillhouse.functions.values import literal, indicator
from tillhouse.jobs.checks import count_records_where, preaggregate_sales
from tillhouse.jobs.metrics import FRESHNESS, KNOWN_PRODUCTS
from tillhouse.jobs.sales import has_valid_values, is_fresh
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.sequences import Series, group_runs

SCORE_COLUMNS = [
    "metric_date",
    "metric_category",
    "metric_name",
    "metric_value",
    "threshold_value",
    "status",
]


def with_status(metrics_df: DataFrame) -> DataFrame:
    """Add `higher_is_better` and `status` if `status` is missing. Only the warehouse's own table stores them."""
    if "status" in metrics_df.columns:
        return metrics_df
    status = threshold_status("metric_value", "threshold_value")
    return metrics_df.withColumns({"higher_is_better": F.lit(True), "status": status})


def build_dashboard(
    metrics_df: DataFrame, as_of: datetime, lookback_days: int = 7
) -> DataFrame:
    """Return recent measurements sorted by category, failures first, then newest first, numbered in `sort_position`."""
    recent_df = with_status(metrics_df).where(
        F.col("metric_date") >= literal(as_of - timedelta(days=lookback_days))
    )
    sort_cols = [
        fold("metric_category"),
        F.col("status") != "Failed",
        F.desc("metric_date"),
        "metric_id",
    ]
    detail_cols = [
        "source_system",
        "table_name",
        "column_name",
        "check_description",
        "records_tested",
        "invalid_records",
    ]
    error_percentage = percentage("invalid_records", "records_tested", "decimal(5,2)")
    return (
        number_rows(recent_df, "sort_position", sort_cols)
        .select(
            "sort_position",
            *SCORE_COLUMNS,
            *detail_cols,
            error_percentage.alias("error_percentage")
        )
        .orderBy("sort_position")
    )


def find_failure_streaks(metrics_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per metric and source system, with its recovery time."""
    scored_df = with_status(metrics_df).where(F.col("threshold_value").isNotNull())
    series = Series(
        ["source_system", "metric_name"], "metric_date", tiebreak=["metric_id"]
    )
    worst_value = F.when(
        F.bool_and("higher_is_better"), F.min("metric_value")
    ).otherwise(F.max("metric_value"))
    return (
        group_runs(
            scored_df, series, F.col("status") == "Failed", ended_at="recovered_at"
        )
        .agg(
            F.min(F.struct(*series.order))["metric_id"].alias("first_metric_id"),
            F.min("metric_date").alias("first_failed"),
            F.max("metric_date").alias("last_failed"),
            F.count("*").alias("failures"),
            worst_value.alias("worst_value"),
        )
        .select(
            "first_metric_id",
            *series.keys,
            "first_failed",
            "last_failed",
            "failures",
            "worst_value",
            "recovered_at"
        )
    )


def quality_by_store_and_day(stg_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Measure validity, product referential integrity and freshness per store and load date, to trace bad data."""
    load_day = cast_to_date("load_date").alias("load_day")
    preaggregated_df = preaggregate_sales(
        stg_sales,
        dim_product,
        "store_id",
        load_day,
        valid=indicator(has_valid_values()),
        fresh=indicator(is_fresh()),
    )
    tested_count = F.sum("records")
    meets_thresholds = (F.col("reference_pct") >= KNOWN_PRODUCTS.threshold) & (
        F.col("freshness_pct") >= FRESHNESS.threshold
    )
    return (
        preaggregated_df.groupBy("store_id", "load_day")
        .agg(
            tested_count.alias("records_tested"),
            percentage(F.sum("valid"), tested_count).alias("validity_pct"),
            percentage(count_records_where(F.col("is_known")), tested_count).alias(
                "reference_pct"
            ),
            percentage(F.sum("fresh"), tested_count).alias("freshness_pct"),
        )
        .withColumn("status", F.when(meets_thresholds, "Passed").otherwise("Failed"))
    )
