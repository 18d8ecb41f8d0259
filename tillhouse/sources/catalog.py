"""Specs for every table that the warehouse reads or writes."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, day_name, is_weekend, month_key
from tillhouse.functions.numbers import (
    DAILY_MONEY_TYPE,
    MONEY_TYPE,
    RATE_TYPE,
    TOTAL_MONEY_TYPE,
    safe_divide,
    threshold_status,
)
from tillhouse.sources.specs import NOW, Field, ForeignKey, PrimaryKey, TableSpec

TIMESTAMP_TYPE = "timestamp_ntz"


def _month_key_field(date_column: str, name: str) -> Field:
    return Field(name, "int", computed=lambda: month_key(date_column))


def _hourly_quality_status() -> Column:
    has_invalid = F.col("invalid_values") > 0
    has_unknown = F.col("unknown_products") > 0
    return (
        F.when(has_invalid, "Failed").when(has_unknown, "Warning").otherwise("Success")
    )


def _make_sum_aggregator(
    *measures: str, per: tuple[str, ...]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*per).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def _get_latest_stock_levels(counts: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("counted_at", "inventory_id", "quantity_on_hand", "needs_reorder")
    ).alias("latest")
    stock_df = counts.groupBy("product_id", "store_id").agg(
        latest, F.sum("counts_seen").alias("counts_seen")
    )
    return stock_df.select("product_id", "store_id", "latest.*", "counts_seen")


def _ledger_spec(name: str) -> TableSpec:
    """Build the spec for a ledger that stores a fingerprint of every staged row processed by a nightly run."""
    fields = (
        Field("load_day", "int"),
        Field("row_id", "bigint"),
        Field("row_hash", "bigint"),
    )
    return TableSpec(f"seen_{name}", fields)


def _quarantine_spec(name: str, fields: tuple[Field, ...]) -> TableSpec:
    """Build the spec for a quarantine table: the given fields without constraints, plus the rejection `reasons`."""
    unconstrained_fields = [Field(field.name, field.type) for field in fields]
    return TableSpec(
        f"quarantined_{name}",
        (*unconstrained_fields, Field("reasons", "string", required=True)),
    )


_PRODUCT_ATTRIBUTES = (
    Field("product_name", "string", max_length=100),
    Field("category", "string", max_length=50),
    Field("supplier_id", "bigint"),
)
_SUPPLIER_ATTRIBUTES = (
    Field("supplier_name", "string", max_length=100),
    Field("contact_person", "string", max_length=100),
    Field("phone", "string", max_length=20),
    Field("email", "string", max_length=100),
)
_SCD2_FIELDS = (
    Field("effective_date", "date", default=NOW),
    Field("expiration_date", "date"),
    Field("is_current", "boolean", default=True),
)
_SALE_FIELDS = (
    Field("transaction_id", "bigint"),
    Field("product_id", "bigint"),
    Field("store_id", "bigint"),
    Field("sale_date", "date"),
    Field("total_amount", MONEY_TYPE),
    Field("quantity", "int"),
)
_DAILY_GRAIN_FIELDS = (
    Field("date", "date", required=True),
    Field("product_id", "bigint", required=True),
    Field("store_id", "bigint", required=True),
)
_DAILY_TOTAL_FIELDS = (
    Field("total_sales", DAILY_MONEY_TYPE),
    Field("total_quantity", "bigint"),
)
_LOAD_DATE_FIELD = Field("load_date", TIMESTAMP_TYPE, default=NOW)

# Staging tables and external extracts

STG_SALES = TableSpec(
    "stg_sales",
    (
        Field("transaction_id", "bigint"),
        Field("product_id", "bigint"),
        Field("sale_date", TIMESTAMP_TYPE),
        Field("quantity", "int"),
        Field("price", MONEY_TYPE),
        Field("store_id", "bigint"),
        Field("customer_id", "bigint"),
        _LOAD_DATE_FIELD,
    ),
)
STG_INVENTORY = TableSpec(
    "stg_inventory",
    (
        Field("inventory_id", "bigint"),
        Field("product_id", "bigint", required=True),
        Field("store_id", "bigint", required=True),
        Field("inventory_date", TIMESTAMP_TYPE, required=True),
        Field("quantity", "int", required=True),
        Field("load_date", "date", default=NOW),
    ),
    surrogate_key="inventory_id",
)
STG_PRODUCTS = TableSpec(
    "stg_products",
    (Field("product_id", "bigint"), *_PRODUCT_ATTRIBUTES, _LOAD_DATE_FIELD),
)
STG_SUPPLIERS = TableSpec(
    "stg_suppliers",
    (Field("supplier_id", "bigint"), *_SUPPLIER_ATTRIBUTES, _LOAD_DATE_FIELD),
)
STG_PRODUCT_CORRECTIONS = TableSpec(
    "stg_product_corrections",
    (
        Field("correction_id", "bigint"),
        Field("product_id", "bigint"),
        *_PRODUCT_ATTRIBUTES,
        Field("change_date", "date"),
        _LOAD_DATE_FIELD,
    ),
)
PRODUCT_CATALOG = TableSpec(
    "product_catalog",
    (
        Field("product_id", "bigint"),
        Field("product_code", "string"),
        Field("list_price", MONEY_TYPE),
    ),
)
MASTER_CODES = TableSpec(
    "master_codes", (Field("code", "string"), Field("code_set", "string"))
)

CLEANSED_SALES = STG_SALES.extended(name="cleansed_sales")
CLEANSED_PRODUCTS = STG_PRODUCTS.extended(name="cleansed_products")
ACCEPTED_SALES = STG_SALES.extended(name="accepted_sales")
REPAIRED_SALES = STG_SALES.extended(Field("repaired", "boolean"), name="repaired_sales")
DISTINCT_SALES = TableSpec(
    "distinct_sales",
    (
        *[field for field in STG_SALES.fields if field is not _LOAD_DATE_FIELD],
        Field(
            "sale_day",
            "int",
            computed=lambda: F.coalesce(date_key("sale_date"), F.lit(0)),
        ),
        _month_key_field("sale_date", "sale_month"),
    ),
    partition_by="sale_month",
    sort_by=("sale_day", "transaction_id"),
)

# Nightly load state: processed-row ledgers, the latest run's new rows, and sales pending a late-arriving product

SEEN_SALES = _ledger_spec("sales")
SEEN_COUNTS = _ledger_spec("counts")
NEW_SALES = STG_SALES.extended(name="new_sales")
NEW_COUNTS = TableSpec("new_counts", STG_INVENTORY.fields)
PENDING_SALES = STG_SALES.extended(name="pending_sales")

# Dimensions

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Field("product_id", "bigint", required=True),
        *_PRODUCT_ATTRIBUTES,
        *_SCD2_FIELDS,
        Field("reorder_level", "int"),
    ),
    primary_key=PrimaryKey("product_id", among="is_current"),
)
DIM_SUPPLIER = TableSpec(
    "dim_supplier",
    (
        Field("supplier_id", "bigint", required=True),
        *_SUPPLIER_ATTRIBUTES,
        *_SCD2_FIELDS,
    ),
    primary_key=PrimaryKey("supplier_id", among="is_current"),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", "string", max_length=100),
        Field("email", "string", max_length=100),
        Field("postal_code", "string"),
    ),
    surrogate_key="customer_id",
)
DIM_STORE = TableSpec(
    "dim_store",
    (
        Field("store_id", "bigint", required=True),
        Field("store_name", "string", max_length=100),
        Field("location", "string", max_length=100),
    ),
    primary_key=PrimaryKey("store_id"),
)
DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("date", "date"),
        Field("day", "int"),
        Field("month", "int"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("day_of_week", "int"),
        Field("day_name", "string"),
        Field("month_name", "string"),
        Field("is_weekend", "boolean"),
    ),
    primary_key=PrimaryKey("date_key"),
)

# Facts and their change feed

_PRODUCT_FOREIGN_KEY = ForeignKey("product_id", DIM_PRODUCT)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        Field("sales_key", "bigint"),
        *_SALE_FIELDS,
        _month_key_field("sale_date", "sale_month"),
    ),
    surrogate_key="sales_key",
    row_key="sales_key",
    foreign_keys=(_PRODUCT_FOREIGN_KEY,),
    partition_by="sale_month",
)
FACT_INVENTORY = TableSpec(
    "fact_inventory",
    (
        Field("inventory_key", "bigint"),
        Field("product_id", "bigint"),
        Field("store_id", "bigint"),
        Field("date", "date"),
        Field("quantity_on_hand", "int"),
        Field("reorder_level", "int"),
        _month_key_field("date", "count_month"),
    ),
    surrogate_key="inventory_key",
    foreign_keys=(_PRODUCT_FOREIGN_KEY, ForeignKey("store_id", DIM_STORE)),
    partition_by="count_month",
)
FACT_SALES_CHANGES = TableSpec(
    "fact_sales_changes",
    (
        Field("version", "bigint", required=True),
        Field("operation", "int", required=True),
        Field("changed_columns", "string"),
        *_SALE_FIELDS,
    ),
    partition_by="version",
    gather=False,
)
SALES_REPLICA = TableSpec(
    "sales_replica",
    (
        *_SALE_FIELDS,
        Field("last_version", "bigint"),
        _month_key_field("sale_date", "sale_month"),
    ),
    row_key="transaction_id",
    partition_by="sale_month",
)

# Summaries and extracts

FACT_SALES_TREND = TableSpec(
    "fact_sales_trend",
    (
        Field("trend_key", "bigint"),
        Field("product_id", "bigint"),
        Field("date", "date"),
        Field("daily_sales", TOTAL_MONEY_TYPE),
        Field("moving_avg_7_day", MONEY_TYPE),
        Field("moving_avg_30_day", MONEY_TYPE),
        Field("sales_growth_rate", RATE_TYPE),
    ),
    surrogate_key="trend_key",
    row_key="trend_key",
    foreign_keys=(_PRODUCT_FOREIGN_KEY,),
)
FACT_DAILY_SUMMARY = TableSpec(
    "fact_daily_summary",
    (
        Field("summary_id", "bigint"),
        *_DAILY_GRAIN_FIELDS,
        *_DAILY_TOTAL_FIELDS,
        Field(
            "average_unit_price",
            MONEY_TYPE,
            computed=lambda: safe_divide("total_sales", "total_quantity", MONEY_TYPE),
        ),
        Field("day_of_week", "string", computed=lambda: day_name("date")),
        Field("is_weekend", "boolean", computed=lambda: is_weekend("date")),
        _month_key_field("date", "sale_month"),
    ),
    surrogate_key="summary_id",
    foreign_keys=(_PRODUCT_FOREIGN_KEY,),
    partition_by="sale_month",
    sort_by=("product_id", "store_id", "date"),
)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    (
        *_DAILY_GRAIN_FIELDS,
        Field("sales_rows", "bigint"),
        *_DAILY_TOTAL_FIELDS,
        _month_key_field("date", "sale_month"),
    ),
    fold=_make_sum_aggregator(
        "sales_rows",
        "total_sales",
        "total_quantity",
        per=("date", "product_id", "store_id"),
    ),
    grain=("product_id", "store_id", "date"),
    partition_by="sale_month",
    sort_by=("product_id", "store_id", "date"),
)
MONTHLY_REPORT = TableSpec(
    "monthly_report",
    (
        Field("year", "int"),
        Field("month", "int"),
        Field("revenue", TOTAL_MONEY_TYPE),
        Field("total_units_sold", "bigint"),
        Field("revenue_change", TOTAL_MONEY_TYPE, default=0),
        Field("units_change", "bigint", default=0),
    ),
)
STOCK_LEVELS = TableSpec(
    "stock_levels",
    (
        Field("product_id", "bigint", required=True),
        Field("store_id", "bigint", required=True),
        Field("counted_at", TIMESTAMP_TYPE),
        Field("inventory_id", "bigint"),
        Field("quantity_on_hand", "int"),
        Field("counts_seen", "bigint"),
        Field("needs_reorder", "boolean"),
    ),
    fold=_get_latest_stock_levels,
)
CUSTOMER_SPEND = TableSpec(
    "customer_spend",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", "string"),
        Field("email", "string"),
        Field("sales_rows", "bigint"),
        Field("stores_visited", "bigint"),
        Field("total_spent", TOTAL_MONEY_TYPE),
        Field("first_day", "date"),
        Field("last_day", "date"),
    ),
)
CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    (
        Field("month_start", "date"),
        Field("store_id", "bigint"),
        Field("sales_rows", "bigint"),
        Field("sketch", "binary"),
    ),
)

# Audit, quality and quarantine

ETL_AUDIT = TableSpec(
    "etl_audit",
    (
        Field("audit_id", "bigint"),
        Field("job_name", "string", max_length=100),
        Field("start_time", TIMESTAMP_TYPE, default=NOW),
        Field("end_time", TIMESTAMP_TYPE, default=NOW),
        Field("status", "string", max_length=20),
        Field("rows_affected", "bigint"),
    ),
    surrogate_key="audit_id",
)
RECORDED_METRICS = TableSpec(
    "dq_metrics",
    (
        Field("metric_id", "bigint"),
        Field("metric_date", TIMESTAMP_TYPE, required=True, default=NOW),
        Field("metric_category", "string", required=True, max_length=50),
        Field("metric_name", "string", required=True, max_length=100),
        Field("metric_value", RATE_TYPE, required=True),
        Field("threshold_value", RATE_TYPE),
        Field("source_system", "string", required=True, max_length=50),
        Field("table_name", "string", max_length=128),
        Field("column_name", "string", max_length=128),
        Field("check_description", "string", max_length=255),
        Field("records_tested", "bigint"),
        Field("invalid_records", "bigint"),
    ),
)
# Unlike the metrics from upstream systems, the warehouse's own metrics table stores the derived status.
DQ_METRICS = TableSpec(
    "dq_metrics",
    (
        *RECORDED_METRICS.fields,
        Field("higher_is_better", "boolean", required=True, default=True),
        Field(
            "status",
            "string",
            computed=lambda: threshold_status(
                "metric_value", "threshold_value", F.col("higher_is_better")
            ),
        ),
        _month_key_field("metric_date", "metric_month"),
    ),
    surrogate_key="metric_id",
    partition_by="metric_month",
    gather=False,
    sort_by=("metric_category", "status", "metric_date"),
)
QUALITY_MONITOR = TableSpec(
    "quality_monitor",
    (
        Field("hour_start", TIMESTAMP_TYPE, required=True),
        Field("records_tested", "bigint"),
        Field("unknown_products", "bigint"),
        Field("invalid_values", "bigint"),
        Field("stale_rows", "bigint"),
        Field("status", "string", computed=_hourly_quality_status),
    ),
    fold=_make_sum_aggregator(
        "records_tested",
        "unknown_products",
        "invalid_values",
        "stale_rows",
        per=("hour_start",),
    ),
)
MODEL_SCORES = TableSpec(
    "model_scores",
    (
        Field("scored_at", TIMESTAMP_TYPE, default=NOW),
        Field("model", "string", required=True),
        Field("measure", "string", required=True),
        Field("value", "double"),
    ),
)

QUARANTINED_SALES = _quarantine_spec("sales", STG_SALES.fields)
QUARANTINED_FACT_SALES = _quarantine_spec(
    "fact_sales",
    tuple(
        replace(field, type=TOTAL_MONEY_TYPE) if field.type == MONEY_TYPE else field
        for field in _SALE_FIELDS
    ),
)
QUARANTINED_COUNTS = _quarantine_spec("counts", FACT_INVENTORY.data_fields)
QUARANTINED_PRODUCTS = _quarantine_spec(
    "products", (Field("product_id", "bigint"), *_PRODUCT_ATTRIBUTES)
)
QUARANTINED_CORRECTIONS = _quarantine_spec(
    "corrections", STG_PRODUCT_CORRECTIONS.fields
)
QUARANTINED_VERSIONS = _quarantine_spec("product_versions", DIM_PRODUCT.fields)
# Maps each table with key constraints to the quarantine table for rows that violate them.
KEY_VIOLATION_QUARANTINES = {
    spec.name: _quarantine_spec(f"for_{spec.name}", spec.data_fields)
    for spec in (
        DIM_PRODUCT,
        DIM_SUPPLIER,
        DIM_STORE,
        DIM_DATE,
        FACT_SALES,
        FACT_INVENTORY,
        FACT_SALES_TREND,
        FACT_DAILY_SUMMARY,
    )
}
QUARANTINED_RECORDS = _quarantine_spec(
    "records",
    (
        Field("table_name", "string"),
        Field("file_path", "string"),
        Field("raw_text", "string"),
    ),
)

STAGING_TABLES = (STG_SALES, STG_INVENTORY, STG_PRODUCTS, STG_SUPPLIERS)
INPUT_TABLES = (
    *STAGING_TABLES,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_CUSTOMER,
    DIM_STORE,
    PRODUCT_CATALOG,
    MASTER_CODES,
    ETL_AUDIT,
    RECORDED_METRICS,
    STG_PRODUCT_CORRECTIONS,
)
STORED_TABLES = (
    *STAGING_TABLES,
    CLEANSED_SALES,
    CLEANSED_PRODUCTS,
    ACCEPTED_SALES,
    REPAIRED_SALES,
    DISTINCT_SALES,
    SEEN_SALES,
    SEEN_COUNTS,
    NEW_SALES,
    NEW_COUNTS,
    PENDING_SALES,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_STORE,
    DIM_DATE,
    FACT_SALES,
    FACT_INVENTORY,
    FACT_SALES_CHANGES,
    SALES_REPLICA,
    FACT_SALES_TREND,
    FACT_DAILY_SUMMARY,
    DAILY_TOTALS,
    MONTHLY_REPORT,
    STOCK_LEVELS,
    CUSTOMER_SPEND,
    CUSTOMER_SKETCHES,
    ETL_AUDIT,
    DQ_METRICS,
    QUALITY_MONITOR,
    MODEL_SCORES,
    QUARANTINED_SALES,
    QUARANTINED_FACT_SALES,
    QUARANTINED_COUNTS,
    QUARANTINED_PRODUCTS,
    QUARANTINED_CORRECTIONS,
    QUARANTINED_VERSIONS,
    QUARANTINED_RECORDS,
    *KEY_VIOLATION_QUARANTINES.values(),
)
