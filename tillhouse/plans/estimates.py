"""Plans for approximations and predictions. They have no reference SQL; tests check error bounds instead."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import profiling
from tillhouse.models import anomalies, categories, demand
from tillhouse.models.scores import report_scores
from tillhouse.operators.stacking import with_labels, union_by_name
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    TRADING_START_DATE,
    staged_sales,
    create_sandbox,
)
from tillhouse.sources.catalog import (
    CUSTOMER_SKETCHES,
    DIM_CUSTOMER,
    PRODUCT_CATALOG,
    STG_SALES,
)
from tillhouse.sources.inputs import Inputs


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct purchasing customers, per store and overall, from stored sketches."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    sketches_df = warehouse.publish(
        CUSTOMER_SKETCHES, profiling.customer_sketches(inputs.stg_sales)
    )
    return profiling.estimate_monthly_customers(sketches_df)


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key columns with exact null counts and approximate distinct counts."""
    inputs = Inputs(spark, data_dir)
    table_key_columns = (
        (STG_SALES, ["transaction_id", "product_id", "customer_id"]),
        (DIM_CUSTOMER, ["email"]),
        (PRODUCT_CATALOG, ["product_code"]),
    )
    return union_by_name(
        with_labels(
            profiling.profile_keys(inputs.read(spec), columns), table_name=spec.name
        )
        for spec, columns in table_key_columns
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the lag between sale and staging for each store."""
    return profiling.profile_staging_lag(Inputs(spark, data_dir).stg_sales)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently sold products without maintaining a count for every product."""
    return profiling.find_frequent_products(Inputs(spark, data_dir).stg_sales)


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest four weeks of product demand forecasts against actuals, starting five weeks before the `as_of` week."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    forecast_start = as_of.date() - timedelta(weeks=5, days=as_of.weekday())
    forecasts_df = demand.forecast_demand(
        staged_sales(inputs), TRADING_START_DATE, forecast_start
    )
    report_scores(
        warehouse, "demand forecast", demand.compute_forecast_errors(forecasts_df)
    )
    return forecasts_df.drop("last_week_units")


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the product name for each staged product that is new or has no valid category."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    predictions_df = categories.propose_categories(
        inputs.dim_product, inputs.stg_products, inputs.master_codes
    )
    report_scores(
        warehouse, "category prediction", categories.agreement(predictions_df)
    )
    return predictions_df


def staging_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag staged sales and inventory counts whose values are valid but are outliers for their product."""
    inputs = Inputs(spark, data_dir)
    observations_df = anomalies.build_observations(
        inputs.stg_sales, inputs.stg_inventory, TRADING_START_DATE, as_of.date()
    )
    return anomalies.unusual_records(observations_df)
