"""Data quality checks, validation and load reconciliation for staged data."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date, in_date_range
from tillhouse.functions.numbers import MONEY_TYPE, TOTAL_MONEY_TYPE, sum_or_zero
from tillhouse.functions.values import ColumnOrName, holds, indicator
from tillhouse.jobs.audit import FAILED, SUCCESS, WARNING, audited
from tillhouse.jobs.sales import (
    PRODUCT_KEY,
    TRANSACTION_KEY,
    has_valid_values,
    line_amount,
)
from tillhouse.operators import constraints
from tillhouse.operators.lookups import (
    flag_matching,
    distinct_keys_with_flag,
    lookup_join_for_sums,
    anti_join,
)
from tillhouse.operators.stacking import with_labels, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import (
    ACCEPTED_SALES,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    ETL_AUDIT,
    QUARANTINED_SALES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.manifests import Batch, WriteResult
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse

# Audit log job names for the three staged sales checks.
REJECTED_SALES = "Sales ETL - Invalid Data"
MISSING_PRODUCTS = "Data Quality - Missing Product References"
INVALID_VALUES = "Data Quality - Invalid Values"


class ValidationResult(NamedTuple):
    accepted: int
    quarantined: int


def preaggregate_sales(
    stg_sales: DataFrame,
    dim_product: DataFrame,
    *group_cols: ColumnOrName,
    **measures: Column
) -> DataFrame:
    """Prepare staged sales for sum aggregations.

    The result contains `group_cols`, `product_id`, `is_known`, a `records` count and the given measures.
    `is_known` is true if any version of the product exists in the dimension.
    """
    measures = {"records": F.lit(1), **measures}
    measures_df = stg_sales.select(
        *group_cols,
        *PRODUCT_KEY,
        *[expr.alias(name) for name, expr in measures.items()]
    )
    flagged_df = lookup_join_for_sums(
        measures_df,
        distinct_keys_with_flag(dim_product, PRODUCT_KEY, "is_known"),
        PRODUCT_KEY,
        list(measures),
    )
    return flagged_df.withColumn("is_known", holds("is_known"))


def count_records_where(condition: Column) -> Column:
    """Count the staged rows that match `condition`. Applies to the output of `preaggregate_sales`."""
    return sum_or_zero(F.when(condition, F.col("records")))


def has_unknown_product() -> Column:
    """Check for a non-null product id missing from the dimension. Applies to the output of `preaggregate_sales`."""
    return ~F.col("is_known") & F.col("product_id").isNotNull()


def run_sales_checks(stg_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return three audit entries: a failure and a warning for unknown products, and one for non-positive values.

    The first two keep their status even when the count is 0, and follow SQL NOT IN semantics: a sale with a null
    product id is only counted when the dimension is empty.
    """
    unknown_count = count_records_where(
        has_unknown_product() | F.lit(dim_product.isEmpty())
    )
    invalid_count = sum_or_zero("invalid")
    entries = [
        F.struct(
            F.lit(job_name).alias("job_name"),
            F.lit(status).alias("status"),
            count.alias("rows_affected"),
        )
        for job_name, status, count in (
            (REJECTED_SALES, FAILED, unknown_count),
            (MISSING_PRODUCTS, WARNING, unknown_count),
            (
                INVALID_VALUES,
                F.when(invalid_count > 0, FAILED).otherwise(SUCCESS),
                invalid_count,
            ),
        )
    ]
    preaggregated_df = preaggregate_sales(
        stg_sales, dim_product, invalid=indicator(~has_valid_values())
    )
    return preaggregated_df.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


def log_sales_checks(
    warehouse: Warehouse,
    stg_sales: DataFrame,
    dim_product: DataFrame,
    batch: Batch | None = None,
) -> WriteResult:
    """Append the three entries from `run_sales_checks` to the audit table."""
    return warehouse.table(ETL_AUDIT).append(
        run_sales_checks(stg_sales, dim_product), batch
    )


def find_orphan_sales(stg_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the staged sales excluded from a load because their product id is unknown or null."""
    return anti_join(stg_sales, dim_product, PRODUCT_KEY)


def check_product_completeness(stg_products: DataFrame) -> DataFrame:
    """Count null names and categories in staged products. Empty strings don't count as missing."""
    return stg_products.agg(
        F.count_if(F.col("product_name").isNull()).alias("missing_product_names"),
        F.count_if(F.col("category").isNull()).alias("missing_categories"),
        F.count("*").alias("total_records"),
    )


def validate_sales(
    warehouse: Warehouse,
    stg_sales: DataFrame,
    dim_product: DataFrame,
    trading_since: date,
    today: date,
    batch: Batch | None = None,
) -> ValidationResult:
    """Split staged sales into the accepted and quarantine tables, auditing both writes.

    Each quarantined row lists every rule it violates.
    """
    rules = {
        "unknown_product": F.col("is_known"),
        "invalid_quantity": F.col("quantity") > 0,
        "invalid_price": F.col("price") > 0,
        "invalid_date": in_date_range("sale_date", trading_since, today),
    }
    flagged_df = flag_matching(stg_sales, dim_product, PRODUCT_KEY, "is_known")
    checked_df = flagged_df.select(
        *stg_sales.columns, constraints.failed_requirements(rules).alias("reasons")
    )

    def append_with_audit(job_name: str, spec: TableSpec, df: DataFrame) -> int:
        with audited(warehouse, job_name) as run:
            run.rows_affected = (
                warehouse.table(spec).append(df.select(*spec.columns), batch).rows
            )
        return run.rows_affected

    accepted_count, quarantined_count = run_concurrently(
        warehouse.spark,
        lambda: append_with_audit(
            "Sales Validation - Accepted",
            ACCEPTED_SALES,
            checked_df.where("reasons = ''"),
        ),
        lambda: append_with_audit(
            "Sales Validation - Quarantined",
            QUARANTINED_SALES,
            checked_df.where("reasons <> ''"),
        ),
    )
    return ValidationResult(accepted_count, quarantined_count)


def reconcile_loads(stg_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Count the staged sales that are loaded, rejected, dropped or duplicated for each load date.

    Duplicates are computed as the day's rows with a transaction id minus the transactions first seen that day, which
    avoids ranking rows within each transaction.
    """
    load_day = cast_to_date("load_date").alias("load_day")
    has_transaction_id = F.col("transaction_id").isNotNull()
    preaggregated_df = preaggregate_sales(
        stg_sales,
        dim_product,
        load_day,
        amount=line_amount(),
        repeats=indicator(has_transaction_id),
    )
    first_seen_df = (
        stg_sales.where(has_transaction_id)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min("load_date").alias("load_date"))
    )
    return (
        preaggregated_df.unionByName(
            first_seen_df.select(load_day, F.lit(-1).alias("repeats")),
            allowMissingColumns=True,
        )
        .groupBy("load_day")
        .agg(
            F.sum("records").alias("staged_rows"),
            count_records_where(F.col("is_known")).alias("loaded_rows"),
            count_records_where(has_unknown_product()).alias("unknown_product_rows"),
            count_records_where(F.col("product_id").isNull()).alias(
                "null_product_rows"
            ),
            F.sum("repeats").alias("repeated_rows"),
            sum_or_zero("amount").cast(TOTAL_MONEY_TYPE).alias("staged_amount"),
            sum_or_zero(F.when(F.col("is_known"), F.col("amount")))
            .cast(TOTAL_MONEY_TYPE)
            .alias("loaded_amount"),
        )
    )


def find_key_violations(inputs: Inputs) -> DataFrame:
    """Find null and duplicate business keys in the staging tables and in current dimension versions."""
    table_keys = {
        "stg_sales": (inputs.stg_sales, "transaction_id"),
        "stg_products": (inputs.stg_products, "product_id"),
        "stg_suppliers": (inputs.stg_suppliers, "supplier_id"),
        "dim_product": (inputs.dim_product.where("is_current"), "product_id"),
        "dim_supplier": (inputs.dim_supplier.where("is_current"), "supplier_id"),
    }
    return union_by_name(
        with_labels(
            constraints.key_violations(df, [key]).withColumnRenamed(key, "key_value"),
            table_name=name,
        )
        for name, (df, key) in table_keys.items()
    )


def find_orphan_foreign_keys(inputs: Inputs) -> DataFrame:
    """Find product, store, customer and supplier foreign keys that match no version in their dimension."""
    sales_df = inputs.stg_sales
    inventory_df = inputs.stg_inventory
    products_df = inputs.dim_product
    stores_df = inputs.dim_store
    foreign_keys = [
        ("stg_sales", sales_df, "product_id", products_df),
        ("stg_sales", sales_df, "store_id", stores_df),
        ("stg_sales", sales_df, "customer_id", inputs.dim_customer),
        ("stg_inventory", inventory_df, "product_id", products_df),
        ("stg_inventory", inventory_df, "store_id", stores_df),
        ("dim_product", products_df, "supplier_id", inputs.dim_supplier),
    ]
    return union_by_name(
        with_labels(
            constraints.find_orphan_keys(
                child_df, parent_df, [column]
            ).withColumnRenamed(column, "key_value"),
            child_table=name,
            child_column=column,
        )
        for name, child_df, column, parent_df in foreign_keys
    )


def count_column_rule_violations(inputs: Inputs) -> DataFrame:
    """Count the staged values that violate the not-null, length and range constraints of their target tables."""
    sales_rules = [
        constraints.not_null(name) for name in ("product_id", "store_id", "sale_date")
    ]
    sales_rules.append(constraints.decimal_range("total_amount", MONEY_TYPE))
    table_rules = {
        "stg_sales": (
            inputs.stg_sales.withColumn("total_amount", line_amount()),
            sales_rules,
        ),
        "stg_products": (inputs.stg_products, DIM_PRODUCT.column_rules()),
        "stg_suppliers": (inputs.stg_suppliers, DIM_SUPPLIER.column_rules()),
    }
    return union_by_name(
        with_labels(constraints.count_violations(df, rules), table_name=name)
        for name, (df, rules) in table_rules.items()
    )
