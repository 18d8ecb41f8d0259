"""Data quality metric definitions and the functions that compute them.

Each metric produces one row for the metrics table, or no row if there are no records to test.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import at_time, cast_to_date, in_date_range
from tillhouse.functions.numbers import RATE_TYPE, percentage, sum_or_zero
from tillhouse.functions.text import fold, text_equals_any
from tillhouse.jobs.audit import SALES_JOB, SUCCESS
from tillhouse.jobs.sales import PRODUCT_KEY, has_valid_values, is_fresh
from tillhouse.operators.lookups import distinct_keys_with_flag, lookup_join_for_sums
from tillhouse.operators.stacking import union_by_name


@dataclass(frozen=True)
class Metric:
    """A data quality metric, expressed as a percentage of records, and its pass `threshold`.

    The value is the percentage of valid records, or of invalid records when `higher_is_better` is false.
    `subject` has the form `table.column`.
    """

    name: str
    category: str
    threshold: Decimal | None
    source_system: str
    subject: str
    description: str
    higher_is_better: bool = True


# Metric names, categories, thresholds and source systems match those used by the quality dashboard.
NAME_COMPLETENESS = Metric(
    name="Product Name Completeness",
    category="Completeness",
    threshold=Decimal("99.5"),
    source_system="ProductCatalog",
    subject="stg_products.product_name",
    description="Staged products that have a name",
)
QUANTITY_COMPLETENESS = Metric(
    name="Sales Quantity Completeness",
    category="Completeness",
    threshold=Decimal("99.9"),
    source_system="POS_System",
    subject="stg_sales.quantity",
    description="Staged sales that have a quantity",
)
KNOWN_PRODUCTS = Metric(
    name="Valid ProductID References",
    category="Validity",
    threshold=Decimal("99"),
    source_system="POS_System",
    subject="stg_sales.product_id",
    description="Staged sales whose product is in the dimension",
)
POSITIVE_QUANTITIES = Metric(
    name="Positive Sales Quantities",
    category="Validity",
    threshold=Decimal("99.8"),
    source_system="POS_System",
    subject="stg_sales.quantity",
    description="Staged sales of at least one unit",
)
UNIQUE_CODES = Metric(
    name="Unique Product Codes",
    category="Uniqueness",
    threshold=Decimal("100"),
    source_system="ProductCatalog",
    subject="product_catalog.product_code",
    description="Catalog rows that are the first to use their code",
)
DUPLICATE_EMAILS = Metric(
    name="Duplicate Customer Records",
    category="Uniqueness",
    threshold=Decimal("0.5"),
    source_system="CRM_System",
    subject="dim_customer.email",
    description="Customers who repeat another's email address",
    higher_is_better=False,
)
PRICE_CONSISTENCY = Metric(
    name="Price Consistency",
    category="Consistency",
    threshold=Decimal("99"),
    source_system="POS_System",
    subject="stg_sales.price",
    description="Staged sales charged at a list price",
)
DATE_RANGE = Metric(
    name="Date Range Consistency",
    category="Consistency",
    threshold=Decimal("100"),
    source_system="POS_System",
    subject="stg_sales.sale_date",
    description="Staged sales dated between the start of trading and today",
)
ON_TIME_LOADS = Metric(
    name="On-Time Daily Loads",
    category="Timeliness",
    threshold=Decimal("98"),
    source_system="ETL_System",
    subject="etl_audit.end_time",
    description="Days on which the sales load succeeded by the morning deadline",
)
FRESHNESS = Metric(
    name="Data Freshness",
    category="Timeliness",
    threshold=Decimal("99.5"),
    source_system="POS_System",
    subject="stg_sales.sale_date",
    description="Sales staged at most an hour after they were made",
)
POSTAL_ACCURACY = Metric(
    name="Customer Address Accuracy",
    category="Accuracy",
    threshold=Decimal("90"),
    source_system="CRM_System",
    subject="dim_customer.postal_code",
    description="Customers with a listed postal code",
)
CATEGORY_ACCURACY = Metric(
    name="Product Category Accuracy",
    category="Accuracy",
    threshold=Decimal("95"),
    source_system="ProductCatalog",
    subject="dim_product.category",
    description="Current products with a listed category",
)
PRODUCT_COMPLETENESS = Metric(
    name="Product Completeness",
    category="Completeness",
    threshold=None,
    source_system="ProductCatalog",
    subject="stg_products.product_name",
    description="Staged products that have a name",
)
SALES_VALIDITY = Metric(
    name="Sales Validity",
    category="Validity",
    threshold=None,
    source_system="POS_System",
    subject="stg_sales",
    description="Staged sales with a positive quantity and price",
)

LOAD_DEADLINE = time(6)


def measure_row_rules(df: DataFrame, rules: Mapping[Metric, Column]) -> DataFrame:
    """Measure the percentage of rows that pass each rule, in a single scan."""
    return _aggregate_metrics(
        df, {metric: (F.count("*"), F.count_if(rule)) for metric, rule in rules.items()}
    )


def measure_membership(
    df: DataFrame, reference_df: DataFrame, metric: Metric
) -> DataFrame:
    """Measure the percentage of rows that match a row in `reference_df`. Nulls never match."""
    join_keys = df.columns
    counts_df = df.withColumn("records", F.lit(1))
    flagged_df = lookup_join_for_sums(
        counts_df,
        distinct_keys_with_flag(reference_df.toDF(*join_keys), join_keys, "is_allowed"),
        join_keys,
        ["records"],
    )
    return _aggregate_metrics(
        flagged_df,
        {
            metric: (
                F.sum("records"),
                sum_or_zero(F.when(F.col("is_allowed"), F.col("records"))),
            )
        },
    )


def measure_uniqueness(df: DataFrame, column: str, metric: Metric) -> DataFrame:
    """Measure uniqueness of a string column, ignoring nulls. One row per distinct normalized value counts as valid."""
    value_counts_df = df.where(F.col(column).isNotNull()).groupBy(fold(column)).count()
    return _aggregate_metrics(value_counts_df, {metric: (F.sum("count"), F.count("*"))})


def build_sales_rules(trading_since: date, today: date) -> dict[Metric, Column]:
    """Return the row-level validation rules for staged sales, keyed by metric."""
    return {
        QUANTITY_COMPLETENESS: F.col("quantity").isNotNull(),
        POSITIVE_QUANTITIES: F.col("quantity") > 0,
        DATE_RANGE: in_date_range("sale_date", trading_since, today),
        FRESHNESS: is_fresh(),
    }


def measure_name_completeness(
    stg_products: DataFrame, metric: Metric = NAME_COMPLETENESS
) -> DataFrame:
    """Measure the percentage of staged products with a non-null name. Empty strings count as present."""
    return measure_row_rules(stg_products, {metric: F.col("product_name").isNotNull()})


def known_products(stg_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Measure the percentage of staged sales that match any product version. Null product ids are invalid."""
    return measure_membership(
        stg_sales.select(*PRODUCT_KEY), dim_product.select(*PRODUCT_KEY), KNOWN_PRODUCTS
    )


def measure_code_uniqueness(product_catalog: DataFrame) -> DataFrame:
    """Measure product code uniqueness, ignoring case and trailing spaces."""
    return measure_uniqueness(product_catalog, "product_code", UNIQUE_CODES)


def measure_duplicate_emails(dim_customer: DataFrame) -> DataFrame:
    """Measure the duplicate email rate. Every occurrence after the first is a duplicate, even for empty strings."""
    return measure_uniqueness(dim_customer, "email", DUPLICATE_EMAILS)


def measure_price_consistency(
    stg_sales: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Measure the percentage of staged sales whose price matches any list price for the product."""
    sale_prices_df = stg_sales.select(*PRODUCT_KEY, "price")
    list_prices_df = product_catalog.select(*PRODUCT_KEY, "list_price")
    return measure_membership(sale_prices_df, list_prices_df, PRICE_CONSISTENCY)


def measure_on_time_loads(
    etl_audit: DataFrame, job_name: str = SALES_JOB, deadline: time = LOAD_DEADLINE
) -> DataFrame:
    """Measure the percentage of days with a successful run by the deadline, out of the days the job started."""
    deadline_ts = at_time("start_time", deadline.hour, deadline.minute)
    daily_status_df = (
        etl_audit.where(
            text_equals_any("job_name", job_name) & F.col("start_time").isNotNull()
        )
        .groupBy(cast_to_date("start_time"))
        .agg(
            F.bool_or(
                text_equals_any("status", SUCCESS) & (F.col("end_time") <= deadline_ts)
            ).alias("on_time")
        )
    )
    return measure_row_rules(daily_status_df, {ON_TIME_LOADS: F.col("on_time")})


def measure_postal_accuracy(
    dim_customer: DataFrame, master_codes: DataFrame
) -> DataFrame:
    """Measure the percentage of customers whose postal code is in the reference data. Missing codes are invalid."""
    codes_df = dim_customer.select(fold("postal_code").alias("code"))
    return measure_membership(
        codes_df, get_reference_codes(master_codes, "postal"), POSTAL_ACCURACY
    )


def measure_category_accuracy(
    dim_product: DataFrame, master_codes: DataFrame
) -> DataFrame:
    """Measure the percentage of current products whose category is in the reference data.

    Categories are tested as stored, without cleansing.
    """
    codes_df = dim_product.where("is_current").select(fold("category").alias("code"))
    return measure_membership(
        codes_df, get_reference_codes(master_codes, "category"), CATEGORY_ACCURACY
    )


def get_reference_codes(master_codes: DataFrame, code_set: str) -> DataFrame:
    """Return the normalized valid values of `code_set` as a `code` column. The result may contain duplicates."""
    return master_codes.where(F.col("code_set") == code_set).select(
        fold("code").alias("code")
    )


def compute_staging_metrics(stg_products: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Compute product completeness and sales validity for the nightly run. Neither metric has a threshold."""
    sales_validity_df = measure_row_rules(
        stg_sales, {SALES_VALIDITY: has_valid_values()}
    )
    return union_by_name(
        [
            measure_name_completeness(stg_products, PRODUCT_COMPLETENESS),
            sales_validity_df,
        ]
    )


def build_sales_scorecard(
    stg_sales: DataFrame, dim_product: DataFrame, trading_since: date, today: date
) -> DataFrame:
    """Compute the five staged sales metrics. The two scans use disjoint columns, so no column is read twice."""
    return union_by_name(
        [
            measure_row_rules(stg_sales, build_sales_rules(trading_since, today)),
            known_products(stg_sales, dim_product),
        ]
    )


def build_product_scorecard(
    stg_products: DataFrame,
    product_catalog: DataFrame,
    dim_product: DataFrame,
    master_codes: DataFrame,
) -> DataFrame:
    """Compute the product name completeness, code uniqueness and category accuracy metrics."""
    accuracy_df = measure_category_accuracy(dim_product, master_codes)
    return union_by_name(
        [
            measure_name_completeness(stg_products),
            measure_code_uniqueness(product_catalog),
            accuracy_df,
        ]
    )


def build_customer_scorecard(
    dim_customer: DataFrame, master_codes: DataFrame
) -> DataFrame:
    """Compute the duplicate email and postal code accuracy metrics."""
    return union_by_name(
        [
            measure_duplicate_emails(dim_customer),
            measure_postal_accuracy(dim_customer, master_codes),
        ]
    )


def _aggregate_metrics(
    df: DataFrame, count_exprs: Mapping[Metric, Sequence[Column]]
) -> DataFrame:
    """Aggregate to one row per metric. `count_exprs` maps each metric to its tested and valid count expressions."""
    metric_structs = [
        _build_metric_struct(metric, tested_count, valid_count)
        for metric, (tested_count, valid_count) in count_exprs.items()
    ]
    return (
        df.agg(F.array(*metric_structs).alias("all"))
        .select(F.inline("all"))
        .where("records_tested > 0")
    )


def _build_metric_struct(
    metric: Metric, tested_count: Column, valid_count: Column
) -> Column:
    table, _, column = metric.subject.partition(".")
    fields = {
        "metric_name": metric.name,
        "metric_category": metric.category,
        "metric_value": percentage(
            valid_count if metric.higher_is_better else tested_count - valid_count,
            tested_count,
        ),
        "threshold_value": F.lit(metric.threshold).cast(RATE_TYPE),
        "higher_is_better": metric.higher_is_better,
        "records_tested": tested_count,
        "invalid_records": tested_count - valid_count,
        "source_system": metric.source_system,
        "table_name": table,
        "column_name": F.lit(column or None).cast("string"),
        "check_description": metric.description,
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
