"""Plans that build and maintain the dimension tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import dimensions
from tillhouse.jobs.cleansing import cleanse_products
from tillhouse.jobs.dimensions import PRODUCT_SCD_CONFIG, SUPPLIER_SCD_CONFIG
from tillhouse.operators.history import ScdHistory
from tillhouse.operators.stacking import with_labels, union_by_name
from tillhouse.operators.validity import find_history_violations
from tillhouse.plans.cleansing import CATEGORY_BY_ENDING_SQL, CLEAN_CATEGORY_ALIASES_SQL
from tillhouse.plans.common import sql
from tillhouse.plans.common.history_sql import PRODUCTS, SUPPLIERS
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    TRADING_START_DATE,
    create_sandbox,
)
from tillhouse.sources.catalog import DIM_DATE, DIM_PRODUCT, DIM_SUPPLIER
from tillhouse.sources.inputs import Inputs


def load_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the product dimension, excluding products with conflicting staged records."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    dimensions.load_products(warehouse, inputs.stg_products)
    return warehouse.read(DIM_PRODUCT).select(
        PRODUCT_SCD_CONFIG.key, *PRODUCT_SCD_CONFIG.attributes
    )


LOAD_PRODUCT_DIM_SQL = f"""
SELECT product_id, min(product_name) AS product_name, min(category) AS category, min(supplier_id) AS supplier_id
FROM stg_products AS s WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT [{sql.normalize_text("s.product_name")}, {sql.normalize_text("s.category")}, s.supplier_id::TEXT]) = 1
"""


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sale and inventory dates."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return warehouse.publish(
        DIM_DATE,
        dimensions.build_date_dimension(inputs.stg_sales, inputs.stg_inventory),
    )


BUILD_DATE_DIM_SQL = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, day(d)::INT AS day, month(d)::INT AS month,
       year(d)::INT AS year, quarter(d)::INT AS quarter, (dayofweek(d) + 1)::INT AS day_of_week,
       dayname(d) AS day_name, monthname(d) AS month_name, isodow(d) > 5 AS is_weekend
FROM (SELECT sale_date::DATE AS d FROM stg_sales UNION SELECT inventory_date::DATE FROM stg_inventory)
WHERE d IS NOT NULL
"""


def refresh_product_dim(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cleanse staged categories, merge them into the product dimension, and return the inserted versions."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    as_of_date = as_of.date()
    dimensions.refresh_products(
        warehouse, inputs.dim_product, inputs.stg_products, as_of_date
    )
    history = ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG)
    cleansed_df = cleanse_products(inputs.stg_products, as_of_date)
    inserts_by_type = {
        "changed": history.new_versions(cleansed_df, as_of_date),
        "new": history.new_members(cleansed_df, as_of_date),
    }
    versions_df = union_by_name(
        df.withColumn("change", F.lit(change_type))
        for change_type, df in inserts_by_type.items()
    )
    return versions_df.drop("expiration_date", "is_current")


CLEANSED_PRODUCTS = replace(
    PRODUCTS,
    staging=f"(SELECT * REPLACE ({CATEGORY_BY_ENDING_SQL} AS category) FROM ({CLEAN_CATEGORY_ALIASES_SQL}))",
)
REFRESH_PRODUCT_DIM_SQL = f"""
SELECT * EXCLUDE (expiration_date, is_current) FROM (
    SELECT *, 'changed' AS change FROM ({CLEANSED_PRODUCTS.new_versions()})
    UNION ALL SELECT *, 'new' FROM ({CLEANSED_PRODUCTS.new_members()})
)
"""


def scd2_product_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run an SCD2 merge of staged products: expire changed versions, then insert new versions and new products."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    merged_df = ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG).merge(
        inputs.stg_products, as_of.date()
    )
    return warehouse.publish(DIM_PRODUCT, merged_df)


SCD2_PRODUCT_MERGE_SQL = PRODUCTS.merge()


def scd2_merge_null_safe(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a null-safe SCD2 merge of staged products, so a change to or from null also creates a version."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    history = ScdHistory(
        inputs.dim_product, replace(PRODUCT_SCD_CONFIG, null_safe=True)
    )
    return warehouse.publish(
        DIM_PRODUCT, history.merge(inputs.stg_products, as_of.date())
    )


SCD2_MERGE_NULL_SAFE_SQL = replace(PRODUCTS, differs="IS DISTINCT FROM").merge()


def scd2_category_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run an SCD2 merge of staged products that tracks only the category; new versions inherit other attributes."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    history = ScdHistory(
        inputs.dim_product, replace(PRODUCT_SCD_CONFIG, attributes=("category",))
    )
    return warehouse.publish(
        DIM_PRODUCT, history.merge(inputs.stg_products, as_of.date())
    )


SCD2_CATEGORY_MERGE_SQL = replace(
    PRODUCTS, attributes=("category",), untracked=("product_name", "supplier_id")
).merge()


def scd2_product_expire(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Expire current product versions that differ from any of their staged records, without inserting rows."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    updated_df = ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG).expire(
        inputs.stg_products, as_of.date()
    )
    return warehouse.publish(DIM_PRODUCT, updated_df)


SCD2_PRODUCT_EXPIRE_SQL = PRODUCTS.expire()


def scd2_product_new_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the new versions that an SCD2 merge would insert for changed products."""
    inputs = Inputs(spark, data_dir)
    return ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG).new_versions(
        inputs.stg_products, as_of.date()
    )


SCD2_PRODUCT_NEW_VERSIONS_SQL = PRODUCTS.new_versions()


def scd2_product_new_members(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the initial versions of staged products that are not yet in the dimension."""
    inputs = Inputs(spark, data_dir)
    return ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG).new_members(
        inputs.stg_products, as_of.date()
    )


SCD2_PRODUCT_NEW_MEMBERS_SQL = PRODUCTS.new_members()


def scd2_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed daily merges so that each product change takes effect on its load date."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    merged_df = ScdHistory(inputs.dim_product, PRODUCT_SCD_CONFIG).merge_by_day(
        inputs.stg_products
    )
    return warehouse.publish(DIM_PRODUCT, merged_df)


SCD2_PRODUCT_BACKFILL_SQL = PRODUCTS.merge_by_day()


def scd2_supplier_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run an SCD2 merge of staged suppliers, tracking name, contact person, phone and email."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    dimensions.refresh_suppliers(
        warehouse, inputs.dim_supplier, inputs.stg_suppliers, as_of.date()
    )
    return warehouse.read(DIM_SUPPLIER)


SCD2_SUPPLIER_MERGE_SQL = SUPPLIERS.merge()


def scd2_supplier_expire(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Expire current supplier versions that differ from any of their staged records, without inserting rows."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    updated_df = ScdHistory(inputs.dim_supplier, SUPPLIER_SCD_CONFIG).expire(
        inputs.stg_suppliers, as_of.date()
    )
    return warehouse.publish(DIM_SUPPLIER, updated_df)


SCD2_SUPPLIER_EXPIRE_SQL = SUPPLIERS.expire()


def scd2_supplier_new_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the new versions that an SCD2 merge would insert for changed suppliers."""
    inputs = Inputs(spark, data_dir)
    return ScdHistory(inputs.dim_supplier, SUPPLIER_SCD_CONFIG).new_versions(
        inputs.stg_suppliers, as_of.date()
    )


SCD2_SUPPLIER_NEW_VERSIONS_SQL = SUPPLIERS.new_versions()


def scd2_supplier_new_members(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append suppliers that are not yet in the dimension and return only the inserted rows."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    dim_table = warehouse.table(DIM_SUPPLIER)
    dim_table.append(inputs.dim_supplier)
    return dim_table.read_written(
        dimensions.add_new_suppliers(warehouse, inputs.stg_suppliers, as_of.date())
    )


SCD2_SUPPLIER_NEW_MEMBERS_SQL = SUPPLIERS.new_members()


def scd2_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products and suppliers whose SCD2 history fails integrity checks."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        with_labels(
            find_history_violations(inputs.read(spec), key).withColumnRenamed(
                key, "member_id"
            ),
            table_name=spec.name,
        )
        for spec, key in (
            (DIM_PRODUCT, PRODUCT_SCD_CONFIG.key),
            (DIM_SUPPLIER, SUPPLIER_SCD_CONFIG.key),
        )
    )


SCD2_HISTORY_CHECK_SQL = """
WITH versions AS (
    SELECT *, effective_date < ends AS covers FROM (
        SELECT 'dim_product' AS table_name, product_id AS member_id, effective_date,
               coalesce(expiration_date, 'infinity') AS ends, is_current FROM dim_product
        UNION ALL
        SELECT 'dim_supplier', supplier_id, effective_date, coalesce(expiration_date, 'infinity'), is_current
        FROM dim_supplier
    )
),
compared AS (
    SELECT *, max(ends) FILTER (covers) OVER (
        PARTITION BY table_name, member_id ORDER BY effective_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM versions
)
SELECT table_name, member_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (effective_date IS NULL) AS undated_versions,
       count(*) FILTER (covers AND effective_date > covered_until) > 0 AS has_gap,
       count(*) FILTER (covers AND effective_date < covered_until) > 0 AS has_overlap
FROM compared GROUP BY table_name, member_id
HAVING has_gap OR has_overlap OR undated_versions > 0 OR current_versions <> 1
"""


def scd2_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving product changes at their effective dates and return the full dimension."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    dimensions.correct_products(
        warehouse, inputs.dim_product, inputs.stg_product_corrections
    )
    return warehouse.read(DIM_PRODUCT)


_CORRECTS_SQL = " OR ".join(
    f"{sql.normalize_text(f'd.{name}::TEXT')} <> {sql.normalize_text(f'c.{name}::TEXT')}"
    for name in PRODUCTS.attributes
)
SCD2_LATE_CORRECTION_SQL = f"""
WITH RECURSIVE corrections AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY change_date) AS step FROM (
        FROM stg_product_corrections WHERE change_date IS NOT NULL
        {sql.keep_greatest("product_id, change_date", "correction_id")}
    )
),
states AS (
    SELECT 0::BIGINT AS step, * FROM dim_product
    UNION ALL
    SELECT c.step, d.product_id, if(is_successor, c.product_name, d.product_name),
           if(is_successor, c.category, d.category), if(is_successor, c.supplier_id, d.supplier_id),
           if(is_successor, c.change_date, d.effective_date),
           if(splits AND NOT is_successor, c.change_date, d.expiration_date),
           if(splits AND NOT is_successor, false, d.is_current), d.reorder_level
    FROM (
        SELECT d, c, (change_date >= coalesce(effective_date, '-infinity')
               AND change_date < coalesce(expiration_date, 'infinity') AND ({_CORRECTS_SQL})) IS TRUE AS splits
        FROM states AS d JOIN corrections AS c ON c.product_id = d.product_id AND c.step = d.step + 1
    ), (VALUES (false), (true)) AS halves (is_successor)
    WHERE if(splits, is_successor OR d.effective_date IS DISTINCT FROM c.change_date, NOT is_successor)
)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY product_id)
"""


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's history as contiguous dated versions ending in a current one; return the dimension."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    dimensions.repair_products(warehouse, inputs.dim_product, TRADING_START_DATE)
    return warehouse.read(DIM_PRODUCT)


_TIEBREAK_ORDER = (
    "is_current IS TRUE",
    "coalesce(expiration_date, 'infinity')",
    *PRODUCTS.attributes,
    "reorder_level",
)
SCD2_HISTORY_REPAIR_SQL = f"""
WITH dated AS (
    SELECT * REPLACE (coalesce(effective_date, (
        SELECT max(o.expiration_date) FROM dim_product AS o
        WHERE o.product_id = d.product_id AND o.expiration_date < coalesce(d.expiration_date, 'infinity')
    ), DATE '2024-01-01') AS effective_date) FROM dim_product AS d
),
kept AS (
    FROM (
        FROM dated QUALIFY effective_date
            <= coalesce(max(if(is_current, effective_date, NULL)) OVER (PARTITION BY product_id), 'infinity')
    ) {sql.keep_greatest("product_id, effective_date", *_TIEBREAK_ORDER)}
)
SELECT * REPLACE (
    lead(effective_date) OVER chain AS expiration_date, lead(effective_date) OVER chain IS NULL AS is_current
) FROM kept WINDOW chain AS (PARTITION BY product_id ORDER BY effective_date)
"""
