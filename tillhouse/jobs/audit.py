"""Audit logging and reporting for job runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.numbers import TOTAL_MONEY_TYPE, sum_or_zero
from tillhouse.functions.text import fold, text_equals_any
from tillhouse.jobs.sales import line_amount
from tillhouse.operators.intervals import sum_within_intervals
from tillhouse.operators.lookups import lookup_join
from tillhouse.sources.catalog import ETL_AUDIT
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse

SUCCESS = "Success"
FAILED = "Failed"
WARNING = "Warning"
# Full and incremental sales loads share a job name so that either advances the load watermark.
SALES_JOB = "Sales ETL"


@dataclass
class AuditRun:
    """Metrics that a job run reports to the audit log."""

    rows_affected: int = 0


class LastSuccess(NamedTuple):
    """The latest start time and latest end time across a job's successful runs, each None if unavailable."""

    started: datetime | None
    ended: datetime | None


@contextmanager
def audited(
    warehouse: Warehouse, job_name: str, batch: Batch | None = None
) -> Iterator[AuditRun]:
    """Log the enclosed block as one job run. Exceptions are logged as failures with 0 rows and re-raised.

    If `batch` is given, the audit table also tracks whether that batch has ever succeeded.
    """
    run, start_time = AuditRun(), warehouse.clock()

    def log_run(status: str, rows_affected: int, completed_batch: Batch | None) -> None:
        entry = (job_name, start_time, warehouse.clock(), status, rows_affected)
        warehouse.table(ETL_AUDIT).append(
            create_literal_df(warehouse.spark, ETL_AUDIT.data_columns, [entry]),
            completed_batch,
        )

    try:
        yield run
    except Exception:
        log_run(FAILED, 0, None)
        raise
    log_run(SUCCESS, run.rows_affected, batch)


def get_successful_runs(etl_audit: DataFrame, job_name: str = SALES_JOB) -> DataFrame:
    """Return a job's successful runs, ignoring case and trailing spaces in the job name and status."""
    return etl_audit.where(
        text_equals_any("job_name", job_name) & text_equals_any("status", SUCCESS)
    )


def last_success(etl_audit: DataFrame, job_name: str = SALES_JOB) -> LastSuccess:
    return LastSuccess(
        *get_successful_runs(etl_audit, job_name)
        .agg(F.max("start_time"), F.max("end_time"))
        .first()
    )


def summarize_job_health(etl_audit: DataFrame) -> DataFrame:
    """Summarize each job's run counts, rows loaded, mean duration, last success and failed runs started since then."""
    is_success = text_equals_any("status", SUCCESS)
    is_failure = text_equals_any("status", FAILED)
    # Wrap the job name in a struct to make the join key null-safe.
    runs_df = etl_audit.withColumn("job", F.struct(fold("job_name").alias("name")))
    last_success_df = (
        runs_df.where(is_success).groupBy("job").agg(F.max("end_time").alias("mark"))
    )
    is_after_last_success = F.col("mark").isNull() | (
        F.col("start_time") > F.col("mark")
    )
    duration_seconds = seconds_between("start_time", "end_time")
    return (
        lookup_join(runs_df, last_success_df, ["job"])
        .groupBy(F.col("job.name").alias("job_name"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_success).alias("successes"),
            F.count_if(is_failure).alias("failures"),
            sum_or_zero(F.when(is_success, F.col("rows_affected"))).alias(
                "rows_loaded"
            ),
            F.max("mark").alias("last_success"),
            F.count_if(is_failure & is_after_last_success).alias("failures_since"),
            F.try_divide(
                F.sum(duration_seconds).cast("double"), F.count(duration_seconds)
            ).alias("mean_seconds"),
        )
    )


def get_sales_staged_during_runs(
    etl_audit: DataFrame, stg_sales: DataFrame, job_name: str = SALES_JOB
) -> DataFrame:
    """Total the sales staged during each successful run. Using the run's end time as a watermark would skip them."""
    runs_df = get_successful_runs(etl_audit, job_name).select(
        "audit_id", "start_time", "end_time"
    )
    staged_df = stg_sales.select(
        "load_date",
        F.lit(1).alias("rows_at_risk"),
        line_amount().alias("amount_at_risk"),
    )
    totals_df = sum_within_intervals(
        runs_df,
        "start_time",
        "end_time",
        staged_df,
        "load_date",
        ["rows_at_risk", "amount_at_risk"],
    )
    return totals_df.withColumn(
        "amount_at_risk", F.col("amount_at_risk").cast(TOTAL_MONEY_TYPE)
    )
