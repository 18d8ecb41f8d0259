"""Plans that run data quality checks on staged data before it is used downstream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import checks
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    TRADING_START_DATE,
    read_without_generated_columns,
    create_sandbox,
)
from tillhouse.sources.catalog import ETL_AUDIT, QUARANTINED_SALES
from tillhouse.sources.inputs import Inputs


def _run_audit_check(
    spark: SparkSession, data_dir: str, as_of: datetime, job_name: str
) -> DataFrame:
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    audit_entry = checks.run_sales_checks(inputs.stg_sales, inputs.dim_product).where(
        F.col("job_name") == job_name
    )
    warehouse.table(ETL_AUDIT).append(audit_entry)
    return read_without_generated_columns(warehouse, ETL_AUDIT)


def _audit_check_sql(job_name: str, status: str, condition: str) -> str:
    return f"""
    SELECT '{job_name}' AS job_name, {sql.CLOCK} AS start_time, {sql.CLOCK} AS end_time, {status} AS status,
           count(*) AS rows_affected
    FROM stg_sales WHERE {condition}"""


def dq_rejected_sales(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log a failure with the count of staged sales rejected for an unknown product."""
    return _run_audit_check(spark, data_dir, as_of, checks.REJECTED_SALES)


_IS_UNKNOWN_SQL = "product_id NOT IN (SELECT product_id FROM dim_product)"
DQ_REJECTED_SALES_SQL = _audit_check_sql(
    "Sales ETL - Invalid Data", "'Failed'", _IS_UNKNOWN_SQL
)


def dq_missing_references(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log a warning with the count of staged sales whose product is missing from the dimension."""
    return _run_audit_check(spark, data_dir, as_of, checks.MISSING_PRODUCTS)


DQ_MISSING_REFERENCES_SQL = _audit_check_sql(
    "Data Quality - Missing Product References", "'Warning'", _IS_UNKNOWN_SQL
)


def dq_invalid_values(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Log the count of staged sales with a non-positive quantity or price; the check fails if there are any."""
    return _run_audit_check(spark, data_dir, as_of, checks.INVALID_VALUES)


DQ_INVALID_VALUES_SQL = _audit_check_sql(
    "Data Quality - Invalid Values",
    "if(count(*) = 0, 'Success', 'Failed')",
    "least(quantity, price) <= 0",
)


def dq_sales_audit_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run all three staged sales checks in a single scan, log them and return the audit rows."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    checks.log_sales_checks(warehouse, inputs.stg_sales, inputs.dim_product)
    return read_without_generated_columns(warehouse, ETL_AUDIT)


DQ_SALES_AUDIT_CHECKS_SQL = f"""
{DQ_REJECTED_SALES_SQL} UNION ALL {DQ_MISSING_REFERENCES_SQL} UNION ALL {DQ_INVALID_VALUES_SQL}
"""


def dq_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales with no matching product."""
    inputs = Inputs(spark, data_dir)
    return checks.find_orphan_sales(inputs.stg_sales, inputs.dim_product)


DQ_ORPHAN_SALES_SQL = "SELECT * FROM stg_sales ANTI JOIN dim_product USING (product_id)"


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing names and categories among staged product records."""
    return checks.check_product_completeness(Inputs(spark, data_dir).stg_products)


DQ_COMPLETENESS_SQL = """
SELECT count(*) - count(product_name) AS missing_product_names, count(*) - count(category) AS missing_categories,
       count(*) AS total_records
FROM stg_products
"""


def sales_validation_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate staged sales and return the quarantined rows with their rejection reasons."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    checks.validate_sales(
        warehouse,
        inputs.stg_sales,
        inputs.dim_product,
        TRADING_START_DATE,
        as_of.date(),
    )
    return warehouse.read(QUARANTINED_SALES)


SALES_VALIDATION_QUARANTINE_SQL = f"""
SELECT *, concat_ws(',', if({sql.IS_KNOWN_PRODUCT}, NULL, 'unknown_product'), if(quantity > 0, NULL, 'invalid_quantity'),
    if(price > 0, NULL, 'invalid_price'), if({sql.IS_IN_TRADING_PERIOD}, NULL, 'invalid_date')) AS reasons
FROM stg_sales
EXCEPT ALL
SELECT *, '' FROM stg_sales
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged sales by load date, counting loaded, rejected, silently dropped and duplicate rows."""
    inputs = Inputs(spark, data_dir)
    return checks.reconcile_loads(inputs.stg_sales, inputs.dim_product)


LOAD_RECONCILIATION_SQL = f"""
SELECT load_date::DATE AS load_day, count(*) AS staged_rows, count(*) FILTER (is_known) AS loaded_rows,
       count(product_id) FILTER (NOT is_known) AS unknown_product_rows,
       count(*) - count(product_id) AS null_product_rows, count(transaction_id) FILTER (arrival > 1) AS repeated_rows,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS staged_amount,
       coalesce(sum(amount) FILTER (is_known), 0)::DECIMAL(20,2) AS loaded_amount
FROM (
    SELECT *, {sql.IS_KNOWN_PRODUCT} AS is_known, {sql.AMOUNT} AS amount,
           row_number() OVER (PARTITION BY transaction_id ORDER BY load_date NULLS LAST) AS arrival
    FROM stg_sales
)
GROUP BY ALL
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in staging tables and current dimension versions."""
    return checks.find_key_violations(Inputs(spark, data_dir))


CHECK_PRIMARY_KEY_SQL = """
SELECT table_name, key_value, if(key_value IS NULL, 'null', 'duplicate') AS violation, count(*) AS row_count
FROM (
    SELECT 'stg_sales' AS table_name, transaction_id AS key_value FROM stg_sales
    UNION ALL SELECT 'stg_products', product_id FROM stg_products
    UNION ALL SELECT 'stg_suppliers', supplier_id FROM stg_suppliers
    UNION ALL SELECT 'dim_product', product_id FROM dim_product WHERE is_current
    UNION ALL SELECT 'dim_supplier', supplier_id FROM dim_supplier WHERE is_current
)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, store, customer and supplier foreign keys that are missing from their dimensions."""
    return checks.find_orphan_foreign_keys(Inputs(spark, data_dir))


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS key_value, count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, column, parent in (
        ("stg_sales", "product_id", "dim_product"),
        ("stg_sales", "store_id", "dim_store"),
        ("stg_sales", "customer_id", "dim_customer"),
        ("stg_inventory", "product_id", "dim_product"),
        ("stg_inventory", "store_id", "dim_store"),
        ("dim_product", "supplier_id", "dim_supplier"),
    )
)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that would violate the not-null, length and range constraints of their target columns."""
    return checks.count_column_rule_violations(Inputs(spark, data_dir))


CHECK_COLUMN_RULES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
           count(*) FILTER ({violation_condition}) AS violations
    FROM {table}"""
    for table, column, rule, violation_condition in (
        ("stg_sales", "product_id", "not_null", "product_id IS NULL"),
        ("stg_sales", "store_id", "not_null", "store_id IS NULL"),
        ("stg_sales", "sale_date", "not_null", "sale_date IS NULL"),
        (
            "stg_sales",
            "total_amount",
            "decimal_range",
            f"abs({sql.AMOUNT}) > 99999999.99",
        ),
        ("stg_products", "product_id", "not_null", "product_id IS NULL"),
        ("stg_products", "product_name", "max_length", "length(product_name) > 100"),
        ("stg_products", "category", "max_length", "length(category) > 50"),
        ("stg_suppliers", "supplier_id", "not_null", "supplier_id IS NULL"),
        ("stg_suppliers", "supplier_name", "max_length", "length(supplier_name) > 100"),
        (
            "stg_suppliers",
            "contact_person",
            "max_length",
            "length(contact_person) > 100",
        ),
        ("stg_suppliers", "phone", "max_length", "length(phone) > 20"),
        ("stg_suppliers", "email", "max_length", "length(email) > 100"),
    )
)
