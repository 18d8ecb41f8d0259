"""Plans that compute data quality metrics, append them to the metrics table and return the written rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import metrics
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    TRADING_START_DATE,
    create_sandbox,
)
from tillhouse.sources.catalog import DQ_METRICS
from tillhouse.sources.warehouse import Warehouse


def _record_metrics(
    warehouse: Warehouse, metrics_df: DataFrame, *extra_columns: str
) -> DataFrame:
    table = warehouse.table(DQ_METRICS)
    score_columns = [
        "metric_name",
        "metric_category",
        "metric_value",
        "threshold_value",
        "status",
    ]
    written_df = table.read_written(table.append(metrics_df))
    return written_df.select(
        *score_columns, "records_tested", "invalid_records", *extra_columns
    )


def _record_sales_metric(
    spark: SparkSession, data_dir: str, as_of: datetime, metric: metrics.Metric
) -> DataFrame:
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    rule = metrics.build_sales_rules(TRADING_START_DATE, as_of.date())[metric]
    return _record_metrics(
        warehouse, metrics.measure_row_rules(inputs.stg_sales, {metric: rule})
    )


def _metric_sql(
    name: str,
    category: str,
    threshold: str,
    valid_count: str,
    source: str,
    at_most: bool = False,
) -> str:
    """Build a metric query; `valid_count` aggregates `source`. With `at_most`, the threshold caps the error rate."""
    numerator = "invalid_records" if at_most else "records_tested - invalid_records"
    status = (
        "if(metric_value <= threshold_value, 'Passed', 'Failed')"
        if at_most
        else sql.STATUS
    )
    return f"""
    SELECT '{name}' AS metric_name, '{category}' AS metric_category,
           {sql.rounded_divide(f"100 * ({numerator})", "records_tested", 10, 4)} AS metric_value,
           {threshold}::DECIMAL(10,4) AS threshold_value, {status} AS status, records_tested, invalid_records
    FROM (SELECT count(*) AS records_tested, count(*) - {valid_count} AS invalid_records FROM {source})
    WHERE records_tested > 0"""


def _is_listed_sql(column: str, code_set: str) -> str:
    return f"{sql.normalize_text(column)} IN (SELECT {sql.normalize_text('code')} FROM master_codes WHERE code_set = '{code_set}')"


def metric_name_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of staged product records with a non-null name."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse, metrics.measure_name_completeness(inputs.stg_products)
    )


METRIC_NAME_COMPLETENESS_SQL = _metric_sql(
    "Product Name Completeness",
    "Completeness",
    "99.5",
    "count(product_name)",
    "stg_products",
)


def metric_quantity_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the percentage of staged sales with a non-null quantity."""
    return _record_sales_metric(spark, data_dir, as_of, metrics.QUANTITY_COMPLETENESS)


METRIC_QUANTITY_COMPLETENESS_SQL = _metric_sql(
    "Sales Quantity Completeness",
    "Completeness",
    "99.9",
    "count(quantity)",
    "stg_sales",
)


def metric_valid_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure referential integrity as the percentage of staged sales that reference a known product."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse, metrics.known_products(inputs.stg_sales, inputs.dim_product)
    )


METRIC_VALID_REFERENCES_SQL = _metric_sql(
    "Valid ProductID References",
    "Validity",
    "99",
    f"count(if({sql.IS_KNOWN_PRODUCT}, 1, NULL))",
    "stg_sales",
)


def metric_positive_quantity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the percentage of staged sales with a positive quantity."""
    return _record_sales_metric(spark, data_dir, as_of, metrics.POSITIVE_QUANTITIES)


METRIC_POSITIVE_QUANTITY_SQL = _metric_sql(
    "Positive Sales Quantities",
    "Validity",
    "99.8",
    "count(*) FILTER (quantity > 0)",
    "stg_sales",
)


def metric_unique_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of catalog product codes that are distinct."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse, metrics.measure_code_uniqueness(inputs.product_catalog)
    )


METRIC_UNIQUE_CODES_SQL = _metric_sql(
    "Unique Product Codes",
    "Uniqueness",
    "100",
    f"count(DISTINCT {sql.normalize_text('product_code')})",
    "product_catalog WHERE product_code IS NOT NULL",
)


def metric_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of customer email addresses that are duplicates. Lower is better."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse, metrics.measure_duplicate_emails(inputs.dim_customer)
    )


METRIC_DUPLICATE_EMAILS_SQL = _metric_sql(
    "Duplicate Customer Records",
    "Uniqueness",
    "0.5",
    f"count(DISTINCT {sql.normalize_text('email')})",
    "dim_customer WHERE email IS NOT NULL",
    at_most=True,
)


def metric_price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of staged sales whose price matches a catalog price for the product."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse,
        metrics.measure_price_consistency(inputs.stg_sales, inputs.product_catalog),
    )


METRIC_PRICE_CONSISTENCY_SQL = _metric_sql(
    "Price Consistency",
    "Consistency",
    "99",
    "count(if(price IN (SELECT list_price FROM product_catalog WHERE product_id = s.product_id), 1, NULL))",
    "stg_sales AS s",
)


def metric_date_range(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the percentage of staged sales dated between the start of trading and the `as_of` date."""
    return _record_sales_metric(spark, data_dir, as_of, metrics.DATE_RANGE)


METRIC_DATE_RANGE_SQL = _metric_sql(
    "Date Range Consistency",
    "Consistency",
    "100",
    f"count(*) FILTER ({sql.IS_IN_TRADING_PERIOD})",
    "stg_sales",
)


def metric_on_time_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of run days on which the sales load succeeded by 06:00."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(warehouse, metrics.measure_on_time_loads(inputs.etl_audit))


METRIC_ON_TIME_LOADS_SQL = _metric_sql(
    "On-Time Daily Loads",
    "Timeliness",
    "98",
    "count(*) FILTER (first_success <= day + TIME '06:00:00')",
    f"""(
        SELECT start_time::DATE AS day, min(end_time) FILTER ({sql.IS_SUCCESSFUL_LOAD}) AS first_success
        FROM etl_audit WHERE {sql.normalize_text("job_name")} = 'sales etl' AND start_time IS NOT NULL GROUP BY day
    )""",
)


def metric_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the percentage of sales that reached staging within an hour."""
    return _record_sales_metric(spark, data_dir, as_of, metrics.FRESHNESS)


METRIC_FRESHNESS_SQL = _metric_sql(
    "Data Freshness",
    "Timeliness",
    "99.5",
    f"count(*) FILTER ({sql.IS_FRESH})",
    "stg_sales",
)


def metric_postal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of customers whose postal code is in the reference data."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse,
        metrics.measure_postal_accuracy(inputs.dim_customer, inputs.master_codes),
    )


METRIC_POSTAL_ACCURACY_SQL = _metric_sql(
    "Customer Address Accuracy",
    "Accuracy",
    "90",
    f"count(if({_is_listed_sql('postal_code', 'postal')}, 1, NULL))",
    "dim_customer",
)


def metric_category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of current products whose category is in the reference data."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse,
        metrics.measure_category_accuracy(inputs.dim_product, inputs.master_codes),
    )


METRIC_CATEGORY_ACCURACY_SQL = _metric_sql(
    "Product Category Accuracy",
    "Accuracy",
    "95",
    f"count(if({_is_listed_sql('category', 'category')}, 1, NULL))",
    "dim_product WHERE is_current",
)


def metrics_sales_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score staged sales for completeness, referential integrity, positive quantities, date range and freshness."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    scorecard_df = metrics.build_sales_scorecard(
        inputs.stg_sales, inputs.dim_product, TRADING_START_DATE, as_of.date()
    )
    return _record_metrics(warehouse, scorecard_df)


METRICS_SALES_SCORECARD_SQL = f"""
{METRIC_QUANTITY_COMPLETENESS_SQL} UNION ALL {METRIC_VALID_REFERENCES_SQL} UNION ALL {METRIC_POSITIVE_QUANTITY_SQL}
UNION ALL {METRIC_DATE_RANGE_SQL} UNION ALL {METRIC_FRESHNESS_SQL}
"""


def metrics_product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score product data for name completeness, code uniqueness and category accuracy."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    input_dfs = (
        inputs.stg_products,
        inputs.product_catalog,
        inputs.dim_product,
        inputs.master_codes,
    )
    return _record_metrics(warehouse, metrics.build_product_scorecard(*input_dfs))


METRICS_PRODUCT_SCORECARD_SQL = f"""
{METRIC_NAME_COMPLETENESS_SQL} UNION ALL {METRIC_UNIQUE_CODES_SQL} UNION ALL {METRIC_CATEGORY_ACCURACY_SQL}
"""


def metrics_customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customer data for duplicate email addresses and postal code accuracy."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return _record_metrics(
        warehouse,
        metrics.build_customer_scorecard(inputs.dim_customer, inputs.master_codes),
    )


METRICS_CUSTOMER_SCORECARD_SQL = (
    f"{METRIC_DUPLICATE_EMAILS_SQL} UNION ALL {METRIC_POSTAL_ACCURACY_SQL}"
)


def dq_compute_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the nightly run's product completeness and sales validity metrics."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    metrics_df = metrics.compute_staging_metrics(inputs.stg_products, inputs.stg_sales)
    return _record_metrics(warehouse, metrics_df, "source_system", "metric_date")


DQ_COMPUTE_METRICS_SQL = f"""
SELECT *, 'ProductCatalog' AS source_system, {sql.CLOCK} AS metric_date
FROM ({_metric_sql("Product Completeness", "Completeness", "NULL", "count(product_name)", "stg_products")})
UNION ALL
SELECT *, 'POS_System', {sql.CLOCK}
FROM ({_metric_sql("Sales Validity", "Validity", "NULL", "count(*) FILTER (quantity > 0 AND price > 0)", "stg_sales")})
"""
