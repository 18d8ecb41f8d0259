"""Plans that report on recorded metrics and on the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import audit, monitoring
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import DEFAULT_AS_OF
from tillhouse.sources.inputs import Inputs


def dq_metric_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every recorded metric value against its threshold."""
    return monitoring.with_status(Inputs(spark, data_dir).dq_metrics).select(
        "metric_id", *monitoring.SCORE_COLUMNS
    )


DQ_METRIC_STATUS_SQL = f"""
SELECT metric_id, metric_date, metric_category, metric_name, metric_value, threshold_value, {sql.STATUS} AS status
FROM dq_metrics
"""


def dq_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last seven days of metrics with error percentages, sorted by category with failures first."""
    return monitoring.build_dashboard(Inputs(spark, data_dir).dq_metrics, as_of)


DQ_DASHBOARD_SQL = f"""
SELECT row_number() OVER (
           ORDER BY {sql.normalize_text("scores.metric_category")}, status <> 'Failed', scores.metric_date DESC, metric_id
       ) AS sort_position,
       scores.* EXCLUDE (metric_id), source_system, table_name, column_name, check_description, records_tested,
       invalid_records, {sql.rounded_divide("invalid_records::HUGEINT * 100", "records_tested", 5, 2)} AS error_percentage
FROM ({DQ_METRIC_STATUS_SQL}) AS scores JOIN dq_metrics USING (metric_id)
WHERE scores.metric_date >= {sql.CLOCK} - INTERVAL 7 DAY
"""


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality incidents (consecutive failures of the same metric) and their recovery times."""
    return monitoring.find_failure_streaks(Inputs(spark, data_dir).dq_metrics)


DQ_FAILURE_STREAKS_SQL = """
SELECT first(metric_id ORDER BY metric_date, metric_id) AS first_metric_id, source_system, metric_name,
       min(metric_date) AS first_failed, max(metric_date) AS last_failed, count(*) AS failures,
       min(metric_value) AS worst_value, last(next_date ORDER BY metric_date, metric_id) AS recovered_at
FROM (
    SELECT *, lead(metric_date) OVER series AS next_date,
           count(*) FILTER (metric_value >= threshold_value) OVER series AS passes_so_far
    FROM dq_metrics WHERE threshold_value IS NOT NULL
    WINDOW series AS (PARTITION BY source_system, metric_name ORDER BY metric_date, metric_id)
)
WHERE metric_value < threshold_value GROUP BY source_system, metric_name, passes_so_far
"""


def dq_store_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for staged sales by store and load date."""
    inputs = Inputs(spark, data_dir)
    return monitoring.quality_by_store_and_day(inputs.stg_sales, inputs.dim_product)


DQ_STORE_DAILY_METRICS_SQL = f"""
SELECT *, if(reference_pct >= 99 AND freshness_pct >= 99.5, 'Passed', 'Failed') AS status
FROM (
    SELECT store_id, load_date::DATE AS load_day, count(*) AS records_tested,
           {sql.rounded_divide("100 * count(*) FILTER (quantity > 0 AND price > 0)", "count(*)", 10, 4)} AS validity_pct,
           {sql.rounded_divide("100 * count(*) FILTER (is_known)", "count(*)", 10, 4)} AS reference_pct,
           {sql.rounded_divide(f"100 * count(*) FILTER ({sql.IS_FRESH})", "count(*)", 10, 4)} AS freshness_pct
    FROM (SELECT *, {sql.IS_KNOWN_PRODUCT} AS is_known FROM stg_sales) GROUP BY store_id, load_day
)
"""


def etl_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log per job: run counts by status, duration, last success and subsequent failures."""
    return audit.summarize_job_health(Inputs(spark, data_dir).etl_audit)


ETL_JOB_HEALTH_SQL = f"""
SELECT job AS job_name, count(*) AS runs, count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'failed') AS failures,
       coalesce(sum(rows_affected) FILTER (outcome = 'success'), 0)::BIGINT AS rows_loaded, max(mark) AS last_success,
       count(*) FILTER (outcome = 'failed' AND (mark IS NULL OR start_time > mark)) AS failures_since,
       avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds
FROM (
    SELECT *, {sql.normalize_text("job_name")} AS job, {sql.normalize_text("status")} AS outcome,
           max(end_time) FILTER (outcome = 'success') OVER (PARTITION BY job) AS mark
    FROM etl_audit
)
GROUP BY job
"""


def sales_staged_during_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales staged during each successful sales load, which only a lookback window recovers."""
    inputs = Inputs(spark, data_dir)
    return audit.get_sales_staged_during_runs(inputs.etl_audit, inputs.stg_sales)


SALES_STAGED_DURING_LOADS_SQL = f"""
SELECT audit_id, start_time, end_time, count(load_date) AS rows_at_risk,
       coalesce(sum({sql.AMOUNT}), 0)::DECIMAL(20,2) AS amount_at_risk
FROM etl_audit LEFT JOIN stg_sales ON start_time < load_date AND load_date <= end_time
WHERE {sql.IS_SUCCESSFUL_LOAD} GROUP BY ALL
"""
