"""Plans that demonstrate how a table spec applies types, defaults, keys and computed columns on write."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range
from tillhouse.functions.values import holds
from tillhouse.jobs.keys import filter_valid_foreign_keys
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    month_start,
    read_without_generated_columns,
    staged_before,
    create_sandbox,
)
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DQ_METRICS,
    FACT_INVENTORY,
    STG_SALES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.specs import Field

_KEYED_SALES = replace(
    STG_SALES,
    name="keyed_sales",
    fields=(Field("sales_key", "bigint"), *STG_SALES.fields),
    surrogate_key="sales_key",
)


def staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged inventory counts with their declared schema."""
    return Inputs(spark, data_dir).stg_inventory


STAGED_COUNTS_SQL = "SELECT * FROM stg_inventory"


def append_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged counts of known products and stores to the inventory fact, which casts timestamps to dates."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    columns = [
        "product_id",
        "store_id",
        "inventory_date AS date",
        "quantity AS quantity_on_hand",
    ]
    parent_tables = {"dim_product": inputs.dim_product, "dim_store": inputs.dim_store}
    valid_inventory = filter_valid_foreign_keys(
        FACT_INVENTORY, inputs.stg_inventory.selectExpr(*columns), **parent_tables
    )
    warehouse.table(FACT_INVENTORY).append(valid_inventory)
    return read_without_generated_columns(warehouse, FACT_INVENTORY)


APPEND_ALL_COUNTS_SQL = f"""
SELECT product_id, store_id, inventory_date::DATE AS date, quantity AS quantity_on_hand, NULL::INT AS reorder_level
FROM stg_inventory SEMI JOIN dim_store USING (store_id) WHERE {sql.IS_KNOWN_PRODUCT}
"""


def suppliers_with_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Conform staged supplier records to the dimension's schema, filling the SCD Type 2 columns with defaults."""
    suppliers_with_id = Inputs(spark, data_dir).stg_suppliers.where(
        "supplier_id IS NOT NULL"
    )
    return DIM_SUPPLIER.conform(suppliers_with_id.drop("load_date"), as_of)


SUPPLIERS_WITH_DEFAULTS_SQL = f"""
SELECT * EXCLUDE (load_date), {sql.TODAY} AS effective_date, NULL::DATE AS expiration_date, true AS is_current
FROM stg_suppliers WHERE supplier_id IS NOT NULL
"""


def append_with_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append staged products to the dimension on the day after `as_of`.

    Rows staged on the `as_of` date get the default effective date; all others use their load date.
    """
    inputs, warehouse = create_sandbox(spark, data_dir, as_of + timedelta(days=1))
    products_with_id = inputs.stg_products.where("product_id IS NOT NULL")
    is_staged_on_as_of = holds(in_date_range("load_date", as_of.date(), as_of.date()))
    table = warehouse.table(DIM_PRODUCT)
    table.append(products_with_id.where(is_staged_on_as_of).drop("load_date"))
    table.append(
        products_with_id.where(~is_staged_on_as_of).withColumnRenamed(
            "load_date", "effective_date"
        )
    )
    return table.read()


APPEND_WITH_DEFAULTS_SQL = f"""
SELECT * EXCLUDE (load_date), if(load_date::DATE = {sql.TODAY}, {sql.TODAY} + 1, load_date::DATE) AS effective_date,
       NULL::DATE AS expiration_date, true AS is_current, NULL::INT AS reorder_level
FROM stg_products WHERE product_id IS NOT NULL
"""


def metrics_as_stored(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the metrics table's computed columns for each recorded metric."""
    conformed = DQ_METRICS.conform(Inputs(spark, data_dir).dq_metrics, as_of)
    return conformed.select(
        "metric_id",
        *[F.col(field.name) for field in DQ_METRICS.fields if field.computed],
    )


METRICS_AS_STORED_SQL = f"""
SELECT metric_id, {sql.STATUS} AS status, strftime(metric_date, '%Y%m')::INT AS metric_month FROM dq_metrics
"""


def identity_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append sales staged in earlier months and then the rest, assigning sequential, gapless surrogate keys."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    table = warehouse.table(_KEYED_SALES)
    before_cutoff = holds(staged_before(month_start(as_of)))
    for in_batch in (before_cutoff, ~before_cutoff):
        table.append(inputs.stg_sales.where(in_batch), key_order=STG_SALES.columns)
    return table.read()


IDENTITY_KEYS_SQL = f"""
SELECT row_number() OVER (
    ORDER BY if(load_date < DATE '2025-06-01', 1, 2), {sql.ascending(*STG_SALES.columns)}
) AS sales_key, *
FROM stg_sales
"""
