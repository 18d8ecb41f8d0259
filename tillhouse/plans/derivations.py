"""Plans that derive row-level values from the input tables. Each demonstrates one column expression."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    add_days,
    date_key,
    day_name,
    cast_to_date,
    is_weekend,
    month_name,
)
from tillhouse.functions.numbers import MONEY_TYPE, percentage, safe_divide
from tillhouse.functions.text import text_equals_any
from tillhouse.functions.values import checked_cast, literal
from tillhouse.jobs.audit import SALES_JOB
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import DEFAULT_AS_OF
from tillhouse.sources.inputs import Inputs

# Text


def searchable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase staged product names for search indexing."""
    return Inputs(spark, data_dir).stg_products.select(
        "product_id", F.lower("product_name").alias("search_name")
    )


SEARCHABLE_NAMES_SQL = (
    "SELECT product_id, lower(product_name) AS search_name FROM stg_products"
)


def sales_load_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the job runs that are sales loads, ignoring case and trailing spaces in the job name."""
    is_sales_load = text_equals_any("job_name", SALES_JOB).alias("is_sales_load")
    return Inputs(spark, data_dir).etl_audit.select(
        "audit_id", "job_name", is_sales_load
    )


SALES_LOAD_FLAGS_SQL = f"""
SELECT audit_id, job_name, {sql.normalize_text("job_name")} = 'sales etl' AS is_sales_load FROM etl_audit
"""

# Numbers


def threshold_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between each metric value and its threshold."""
    distance = F.abs(F.col("metric_value") - F.col("threshold_value")).alias("distance")
    return Inputs(spark, data_dir).dq_metrics.select("metric_id", distance)


THRESHOLD_DISTANCES_SQL = """
SELECT metric_id, abs(metric_value - threshold_value)::DECIMAL(11,4) AS distance FROM dq_metrics
"""


def three_for_two_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bundle price, unit price and per-unit saving of a three-for-two offer for each catalog row."""
    bundle_price = F.col("list_price") * 2
    unit_price = safe_divide(bundle_price, F.lit(3), MONEY_TYPE)
    return Inputs(spark, data_dir).product_catalog.select(
        "product_id",
        bundle_price.alias("bundle_price"),
        unit_price.alias("unit_price"),
        (F.col("list_price") - unit_price).alias("saving"),
    )


THREE_FOR_TWO_PRICES_SQL = f"""
SELECT product_id, (list_price * 2)::DECIMAL(12,2) AS bundle_price,
       {sql.rounded_divide("bundle_price", "3", 10, 2)} AS unit_price, (list_price - unit_price)::DECIMAL(11,2) AS saving
FROM product_catalog
"""


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of invalid records for each metric, or null if no records were tested."""
    error_rate = percentage("invalid_records", "records_tested").alias("error_pct")
    return Inputs(spark, data_dir).dq_metrics.select("metric_id", error_rate)


ERROR_RATES_SQL = f"""
SELECT metric_id, {sql.rounded_divide("100 * invalid_records", "records_tested", 10, 4)} AS error_pct FROM dq_metrics
"""


def half_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve each list price, rounding half cents away from zero."""
    half_price = checked_cast(F.col("list_price") * Decimal("0.5"), MONEY_TYPE).alias(
        "half_price"
    )
    return Inputs(spark, data_dir).product_catalog.select(
        "product_id", "list_price", half_price
    )


HALF_PRICES_SQL = f"""
SELECT product_id, list_price, {sql.rounded_divide("list_price", "2", 10, 2)} AS half_price FROM product_catalog
"""

# Dates


def count_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each inventory count."""
    return Inputs(spark, data_dir).stg_inventory.select(
        "inventory_id", cast_to_date("inventory_date").alias("date")
    )


COUNT_DAYS_SQL = "SELECT inventory_id, inventory_date::DATE AS date FROM stg_inventory"


def count_ages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the age in days of each inventory count relative to `as_of`."""
    age = F.datediff(literal(as_of.date()), cast_to_date("inventory_date")).alias(
        "age_in_days"
    )
    return Inputs(spark, data_dir).stg_inventory.select(
        "inventory_id", literal(as_of).alias("as_of"), age
    )


COUNT_AGES_SQL = f"""
SELECT inventory_id, {sql.CLOCK} AS as_of, ({sql.TODAY} - inventory_date::DATE)::INT AS age_in_days FROM stg_inventory
"""


def count_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter, month and day of each inventory count."""
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "day": F.dayofmonth,
    }
    inventory = Inputs(spark, data_dir).stg_inventory
    return inventory.select(
        "inventory_id",
        *[func("inventory_date").alias(name) for name, func in date_parts.items()],
    )


COUNT_PERIODS_SQL = """
SELECT inventory_id, year(inventory_date)::INT AS year, quarter(inventory_date)::INT AS quarter,
       month(inventory_date)::INT AS month, day(inventory_date)::INT AS day
FROM stg_inventory
"""


def count_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week (Sunday = 1) and a weekend flag for each inventory count."""
    day_of_week = F.dayofweek("date").alias("day_of_week")
    weekend_flag = is_weekend("date").alias("is_weekend")
    return count_days(spark, data_dir).select("inventory_id", day_of_week, weekend_flag)


COUNT_WEEKDAYS_SQL = """
SELECT inventory_id, (dayofweek(inventory_date) + 1)::INT AS day_of_week, isodow(inventory_date) > 5 AS is_weekend
FROM stg_inventory
"""


def count_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English day and month names for each inventory count."""
    name_columns = day_name("date").alias("day_name"), month_name("date").alias(
        "month_name"
    )
    return count_days(spark, data_dir).select("inventory_id", *name_columns)


COUNT_DAY_NAMES_SQL = """
SELECT inventory_id, dayname(inventory_date) AS day_name, monthname(inventory_date) AS month_name FROM stg_inventory
"""


def count_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension key for each inventory count."""
    return count_days(spark, data_dir).select(
        "inventory_id", date_key("date").alias("date_key")
    )


COUNT_DATE_KEYS_SQL = "SELECT inventory_id, strftime(inventory_date, '%Y%m%d')::INT AS date_key FROM stg_inventory"


def recount_times(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute when each inventory count is next due, preserving the time of day."""
    recount_at = add_days("inventory_date", days).alias("recount_at")
    return Inputs(spark, data_dir).stg_inventory.select("inventory_id", recount_at)


RECOUNT_TIMES_SQL = "SELECT inventory_id, inventory_date + INTERVAL 28 DAY AS recount_at FROM stg_inventory"
