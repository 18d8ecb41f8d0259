"""End-to-end data quality job: compute all twelve metrics with thresholds and append them to the metrics history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.values import literal
from tillhouse.jobs import metrics, monitoring
from tillhouse.operators.stacking import union_by_name
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    DQ_METRICS,
    ETL_AUDIT,
    STG_PRODUCTS,
    STG_SALES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse


def run_quality_job(
    warehouse: Warehouse, inputs: Inputs, as_of: datetime, trading_since: date
) -> DataFrame:
    """Append the metrics for `as_of` in one idempotent batch and return the dashboard built from the stored history.

    The first run also imports metrics recorded by external systems. Their ids are preserved only if the table is
    empty.
    """
    metrics_table = warehouse.table(DQ_METRICS)
    external_metrics_df = (
        inputs.dq_metrics
        if metrics_table.is_empty()
        else inputs.dq_metrics.drop("metric_id")
    )
    metrics_table.append(external_metrics_df, Batch("recorded elsewhere", 0))
    batch = Batch(
        "quality job", (as_of - datetime.min) // timedelta(microseconds=1)
    ).in_any_order()
    if not metrics_table.write_of(batch):
        with scratch_scope():
            metrics_df = materialize(
                _compute_metrics(warehouse, inputs, trading_since, as_of.date())
            )
            metrics_table.append(
                metrics_df.withColumn("metric_date", literal(as_of)),
                batch,
                key_order=["metric_name"],
            )
    return monitoring.build_dashboard(metrics_table.read(), as_of)


def _compute_metrics(
    warehouse: Warehouse, inputs: Inputs, trading_since: date, today: date
) -> DataFrame:
    """Compute the job's metrics, reading staging and audit data as the union of the input and warehouse tables."""
    stg_sales, stg_products, etl_audit = (
        inputs.read(spec).unionByName(warehouse.read(spec))
        for spec in (STG_SALES, STG_PRODUCTS, ETL_AUDIT)
    )
    dim_product = warehouse.read_or(DIM_PRODUCT, inputs.dim_product)
    return union_by_name(
        [
            metrics.build_sales_scorecard(stg_sales, dim_product, trading_since, today),
            metrics.measure_price_consistency(stg_sales, inputs.product_catalog),
            metrics.build_product_scorecard(
                stg_products, inputs.product_catalog, dim_product, inputs.master_codes
            ),
            metrics.build_customer_scorecard(inputs.dim_customer, inputs.master_codes),
            metrics.measure_on_time_loads(etl_audit),
        ]
    )
