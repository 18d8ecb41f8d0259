"""Plans that load the fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import is_after_watermark
from tillhouse.jobs import inventory, sales_loads
from tillhouse.jobs.audit import last_success
from tillhouse.jobs.sales import TRANSACTION_KEY
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    month_start,
    read_without_generated_columns,
    staged_before,
    create_sandbox,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import ETL_AUDIT, FACT_INVENTORY, FACT_SALES


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of staged sales for known products and return the sales fact table."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    sales_loads.load_sales(warehouse, inputs.stg_sales, inputs.dim_product)
    return read_without_generated_columns(warehouse, FACT_SALES)


LOAD_SALES_FACT_SQL = (
    f"SELECT {sql.FACT_COLUMNS} FROM stg_sales WHERE {sql.IS_KNOWN_PRODUCT}"
)


def audit_of_full_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a full load of the sales fact table and return its audit record."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    sales_loads.load_sales(warehouse, inputs.stg_sales, inputs.dim_product)
    return warehouse.read(ETL_AUDIT)


AUDIT_OF_FULL_LOAD_SQL = f"""
SELECT 1::BIGINT AS audit_id, 'Sales ETL' AS job_name, {sql.CLOCK} AS start_time, {sql.CLOCK} AS end_time,
       'Success' AS status, count(*) AS rows_affected
FROM stg_sales WHERE {sql.IS_KNOWN_PRODUCT}
"""


def load_sales_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append the sales staged since the last successful load and return only the inserted rows.

    The fact table is first seeded with sales up to the watermark recorded in the audit log.
    """
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    staged_df = inputs.stg_sales
    products_df = inputs.dim_product
    already_loaded_df = staged_df.where(
        ~is_after_watermark("load_date", last_success(inputs.etl_audit).ended)
    )
    fact_table = warehouse.table(FACT_SALES)
    run_concurrently(
        spark,
        lambda: warehouse.table(ETL_AUDIT).append(inputs.etl_audit),
        lambda: fact_table.append(
            sales_loads.loadable_sales(already_loaded_df, products_df)
        ),
    )
    write_result = sales_loads.load_new_sales(warehouse, staged_df, products_df)
    return fact_table.read_written(write_result).select(*FACT_SALES.data_columns)


LOAD_SALES_INCREMENTAL_SQL = f"""
WITH mark AS (SELECT coalesce(max(end_time), '-infinity') FROM etl_audit WHERE {sql.IS_SUCCESSFUL_LOAD}),
known AS (SELECT * FROM stg_sales WHERE {sql.IS_KNOWN_PRODUCT} AND transaction_id IS NOT NULL),
first_arrivals AS (
    SELECT * FROM known
    WHERE load_date > (FROM mark)
      AND transaction_id NOT IN (SELECT transaction_id FROM known WHERE load_date <= (FROM mark))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.ascending(*sql.SALE_ORDER)}) = 1
)
SELECT {sql.FACT_COLUMNS} FROM first_arrivals
"""


def sales_fact_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert prior months' sales, then this month's; return each fact row with its action in the second batch."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    is_first_batch = staged_before(month_start(as_of))
    sales_loads.upsert_sales(
        warehouse, inputs.stg_sales.where(is_first_batch), inputs.dim_product
    )
    upserted_df = sales_loads.upsert_sales(
        warehouse, inputs.stg_sales.where(~is_first_batch), inputs.dim_product
    )
    actions_df = upserted_df.select(*TRANSACTION_KEY, "action")
    return (
        read_without_generated_columns(warehouse, FACT_SALES)
        .join(actions_df, TRANSACTION_KEY, "left")
        .fillna({"action": "unchanged"})
    )


SALES_FACT_UPSERT_SQL = f"""
WITH winners AS (
    SELECT *, load_date < DATE '2025-06-01' AS is_earlier FROM stg_sales
    WHERE {sql.IS_KNOWN_PRODUCT} AND transaction_id IS NOT NULL AND load_date IS NOT NULL
    {sql.keep_greatest("transaction_id, is_earlier", *sql.SALE_ORDER)}
),
earlier AS (SELECT {sql.FACT_COLUMNS} FROM winners WHERE is_earlier),
affected AS (SELECT {sql.FACT_COLUMNS} FROM winners WHERE NOT is_earlier EXCEPT FROM earlier)
SELECT *, 'unchanged' AS action FROM earlier ANTI JOIN affected USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM affected SEMI JOIN earlier USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM affected ANTI JOIN earlier USING (transaction_id)
"""


def load_inventory_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load inventory counts staged on the `as_of` date, enriched with reorder levels, and return the fact table."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    inventory.load_inventory(
        warehouse,
        inputs.stg_inventory,
        inputs.dim_product,
        inputs.dim_store,
        as_of.date(),
    )
    return read_without_generated_columns(warehouse, FACT_INVENTORY)


LOAD_INVENTORY_FACT_SQL = f"""
SELECT product_id, store_id, inventory_date::DATE AS date, quantity AS quantity_on_hand, reorder_level
FROM stg_inventory JOIN dim_product USING (product_id) JOIN dim_store USING (store_id)
WHERE is_current AND load_date = {sql.TODAY}
"""
