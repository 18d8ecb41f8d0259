"""Plans that summarize sales per day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import start_of_day
from tillhouse.jobs import summaries
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    staged_before,
    staged_sales,
    create_sandbox,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import DAILY_TOTALS, DQ_METRICS, FACT_DAILY_SUMMARY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.manifests import Batch


def daily_sales_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate sales by day and product, for days that start no earlier than 24 hours before `as_of`."""
    return summaries.product_day_totals(
        staged_sales(Inputs(spark, data_dir)), summaries.window_start(as_of)
    )


DAILY_SALES_SUMMARY_SQL = f"""
SELECT day AS date, product_id, {sql.DAY_TOTALS} FROM {sql.SALES}
WHERE day >= {sql.CLOCK} - INTERVAL 1 DAY GROUP BY ALL
"""


def daily_store_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the summary per day, product and store from yesterday onward, with average unit price and day of week."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    summaries.restate_daily_summary(
        warehouse, staged_sales(inputs), summaries.window_start(start_of_day(as_of))
    )
    return warehouse.read(FACT_DAILY_SUMMARY).drop("summary_id", "sale_month")


DAILY_STORE_SUMMARY_SQL = f"""
SELECT *, {sql.rounded_divide("total_sales", "total_quantity", 10, 2)} AS average_unit_price,
       dayname(date) AS day_of_week, isodow(date) > 5 AS is_weekend
FROM (
    SELECT day AS date, product_id, store_id, {sql.DAY_TOTALS} FROM {sql.SALES}
    WHERE day >= {sql.TODAY} - 1 AND store_id IS NOT NULL GROUP BY ALL
)
"""


def daily_summary_late_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge sales staged in the last three days into the daily totals of earlier sales; return the changed rows."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    sales = staged_sales(inputs)
    before_cutoff = staged_before(as_of.date() - timedelta(days=2))
    summaries.rebuild_daily_totals(warehouse, sales.where(before_cutoff))
    return summaries.add_to_daily_totals(
        warehouse, sales.where(~before_cutoff), Batch("staging", as_of.toordinal())
    )


DAILY_SUMMARY_LATE_REFRESH_SQL = f"""
SELECT day AS date, product_id, store_id, {sql.DAY_TOTALS},
       count(*) FILTER (load_date >= DATE '2025-06-28') AS new_rows,
       if(min(load_date) < DATE '2025-06-28', 'updated', 'inserted') AS action
FROM {sql.SALES} WHERE day IS NOT NULL AND store_id IS NOT NULL AND load_date IS NOT NULL
GROUP BY day, product_id, store_id HAVING new_rows > 0
"""


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all daily totals and the quality metrics, clustered for their query patterns, and return the totals."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    run_concurrently(
        spark,
        lambda: summaries.rebuild_daily_totals(warehouse, staged_sales(inputs)),
        lambda: warehouse.table(DQ_METRICS).append(inputs.dq_metrics),
    )
    return warehouse.read(DAILY_TOTALS).select(
        "sale_month", *summaries.GROUP, "total_sales", "total_quantity"
    )


CLUSTERED_WRITE_SQL = f"""
SELECT strftime(day, '%Y%m')::INT AS sale_month, day AS date, product_id, store_id, {sql.DAY_TOTALS}
FROM {sql.SALES} WHERE day IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
"""
