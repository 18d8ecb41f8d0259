"""Loading and maintaining the product, supplier and date dimensions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_key,
    day_name,
    cast_to_date,
    is_weekend,
    month_name,
)
from tillhouse.functions.text import fold
from tillhouse.jobs.cleansing import cleanse_products
from tillhouse.jobs.sales import PRODUCT_KEY
from tillhouse.operators.constraints import key_violations
from tillhouse.operators.history import ScdHistory, ScdSpec
from tillhouse.operators.lookups import flag_matching
from tillhouse.operators.mending import (
    insert_late_changes,
    repair_history,
    find_unmatched_changes,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    QUARANTINED_CORRECTIONS,
    QUARANTINED_PRODUCTS,
    QUARANTINED_VERSIONS,
)
from tillhouse.sources.manifests import Batch, WriteResult
from tillhouse.sources.warehouse import Warehouse

PRODUCT_SCD_CONFIG = ScdSpec("product_id", ("product_name", "category", "supplier_id"))
SUPPLIER_SCD_CONFIG = ScdSpec(
    "supplier_id", ("supplier_name", "contact_person", "phone", "email")
)


def deduplicate_products(stg_products: DataFrame) -> DataFrame:
    """Deduplicate staged products, ignoring case and trailing spaces and keeping the spelling that sorts first."""
    return (
        stg_products.groupBy(
            "product_id", "supplier_id", fold("product_name"), fold("category")
        )
        .agg(
            F.min("product_name").alias("product_name"),
            F.min("category").alias("category"),
        )
        .select("product_id", *PRODUCT_SCD_CONFIG.attributes)
    )


def load_products(warehouse: Warehouse, stg_products: DataFrame) -> WriteResult:
    """Run the initial load of the product dimension, with every product effective from today.

    Records with a null id, and all records for an id staged with conflicting attributes, are quarantined because they
    would violate the key constraint.
    """
    dim_table = warehouse.table(DIM_PRODUCT)
    if not dim_table.is_empty():
        raise ValueError(
            "the product dimension is already loaded; use refresh_products to bring it up to date"
        )
    deduplicated_df = materialize(deduplicate_products(stg_products))
    reason = F.when(F.col("product_id").isNull(), "null_key").when(
        F.col("in_conflict"), "conflicting_key"
    )
    checked_df = flag_matching(
        deduplicated_df,
        key_violations(deduplicated_df, PRODUCT_KEY),
        PRODUCT_KEY,
        "in_conflict",
    )
    checked_df = checked_df.select(*deduplicated_df.columns, reason.alias("reasons"))
    warehouse.table(QUARANTINED_PRODUCTS).replace(
        checked_df.where("reasons IS NOT NULL")
    )
    return dim_table.replace(checked_df.where("reasons IS NULL").drop("reasons"))


def refresh_products(
    warehouse: Warehouse,
    dim_product: DataFrame,
    stg_products: DataFrame,
    today: date,
    batch: Batch | None = None,
    *,
    aliases_since: date | None = None,
) -> WriteResult:
    """Cleanse staged categories, merge the records into `dim_product` and overwrite the dimension table."""
    merged_df = ScdHistory(dim_product, PRODUCT_SCD_CONFIG).merge(
        cleanse_products(stg_products, today, aliases_since), today
    )
    return warehouse.table(DIM_PRODUCT).replace(merged_df, batch)


def correct_products(
    warehouse: Warehouse, dim_product: DataFrame, corrections_df: DataFrame
) -> WriteResult:
    """Insert late-arriving changes at their effective dates, without cleansing, and overwrite the dimension table.

    Corrections with no product id, no change date or no version covering that date are quarantined, each only once.
    """
    quarantined_df = warehouse.read(QUARANTINED_CORRECTIONS)
    unmatched_df = find_unmatched_changes(
        dim_product, corrections_df, "product_id"
    ).join(quarantined_df, "correction_id", "left_anti")
    reason = F.expr(
        "if(product_id IS NULL, 'no_product', if(change_date IS NULL, 'no_date', 'no_version'))"
    )
    warehouse.table(QUARANTINED_CORRECTIONS).append(
        unmatched_df.withColumn("reasons", reason)
    )
    corrected_df = insert_late_changes(
        dim_product,
        corrections_df,
        replace(PRODUCT_SCD_CONFIG, arrival="correction_id"),
    )
    return warehouse.table(DIM_PRODUCT).replace(corrected_df)


def repair_products(
    warehouse: Warehouse, dim_product: DataFrame, trading_since: date
) -> WriteResult:
    """Repair the SCD history and overwrite the dimension, first quarantining originals of changed or dropped rows."""
    with scratch_scope():
        repaired_df = materialize(
            repair_history(dim_product, "product_id", trading_since)
        )
        warehouse.set_aside(
            QUARANTINED_VERSIONS, dim_product.exceptAll(repaired_df), "history_repaired"
        )
        return warehouse.table(DIM_PRODUCT).replace(repaired_df)


def refresh_suppliers(
    warehouse: Warehouse,
    dim_supplier: DataFrame,
    stg_suppliers: DataFrame,
    today: date,
    batch: Batch | None = None,
) -> WriteResult:
    """Merge staged records into `dim_supplier` and overwrite the dimension table."""
    merged_df = ScdHistory(dim_supplier, SUPPLIER_SCD_CONFIG).merge(
        stg_suppliers, today
    )
    return warehouse.table(DIM_SUPPLIER).replace(merged_df, batch)


def add_new_suppliers(
    warehouse: Warehouse, stg_suppliers: DataFrame, today: date
) -> WriteResult:
    """Append suppliers that are not yet in the dimension table, leaving existing rows unchanged."""
    dim_table = warehouse.table(DIM_SUPPLIER)
    return dim_table.append(
        ScdHistory(dim_table.read(), SUPPLIER_SCD_CONFIG).new_members(
            stg_suppliers, today
        )
    )


def get_activity_dates(stg_sales: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Return the distinct non-null sale and inventory dates as a `date` column."""
    sale_dates_df = stg_sales.select(cast_to_date("sale_date").alias("date"))
    inventory_dates_df = stg_inventory.select(cast_to_date("inventory_date"))
    return sale_dates_df.union(inventory_dates_df).dropna().distinct()


def build_date_dimension(stg_sales: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Build calendar attributes for each sale or inventory date. Dates with no activity are omitted."""
    return get_activity_dates(stg_sales, stg_inventory).select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.dayofweek("date").alias("day_of_week"),
        day_name("date").alias("day_name"),
        month_name("date").alias("month_name"),
        is_weekend("date").alias("is_weekend"),
    )
