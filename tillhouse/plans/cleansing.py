"""Plans that write a cleansed copy of a staging table and return it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import cleansing
from tillhouse.operators.updates import update_where
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import DEFAULT_AS_OF, create_sandbox
from tillhouse.sources.catalog import CLEANSED_PRODUCTS, CLEANSED_SALES, REPAIRED_SALES


def clean_category_aliases(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Map known category aliases to their canonical names for product records staged on the `as_of` date."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    today = as_of.date()
    return warehouse.publish(
        CLEANSED_PRODUCTS,
        cleansing.resolve_category_aliases(inputs.stg_products, today, today),
    )


CLEAN_CATEGORY_ALIASES_SQL = f"""
SELECT product_id, product_name, coalesce(standard, category) AS category, supplier_id, load_date
FROM stg_products LEFT JOIN (
    VALUES ('electronics', 'Electronics'), ('electronic', 'Electronics'),
           ('furniture', 'Furniture'), ('furn', 'Furniture'), ('office furniture', 'Furniture'),
           ('kitchen', 'Kitchen'), ('kitchenware', 'Kitchen')
) AS aliases (spelling, standard) ON spelling = if(load_date::DATE = {sql.TODAY}, {sql.normalize_text("category")}, NULL)
"""


def clean_category_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories to their canonical names by suffix for all staged product records."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return warehouse.publish(
        CLEANSED_PRODUCTS, cleansing.resolve_category_endings(inputs.stg_products)
    )


CATEGORY_BY_ENDING_SQL = f"""CASE regexp_extract({sql.normalize_text("category")}, '(phone|lap|furn)$')
    WHEN 'phone' THEN 'SmartPhone' WHEN 'lap' THEN 'Laptop' WHEN 'furn' THEN 'Furniture' ELSE category END"""
CLEAN_CATEGORY_PATTERNS_SQL = (
    f"SELECT * REPLACE ({CATEGORY_BY_ENDING_SQL} AS category) FROM stg_products"
)


def clean_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative quantities and prices in staged sales with their absolute values."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return warehouse.publish(CLEANSED_SALES, cleansing.drop_signs(inputs.stg_sales))


CLEAN_NEGATIVE_VALUES_SQL = (
    "SELECT * REPLACE (abs(quantity) AS quantity, abs(price) AS price) FROM stg_sales"
)


def restate_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate negative-price sales as returns by negating price and quantity, which preserves the amount."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    assignments = {"price": -F.col("price"), "quantity": -F.col("quantity")}
    return warehouse.publish(
        CLEANSED_SALES, update_where(inputs.stg_sales, assignments, F.col("price") < 0)
    )


RESTATE_REFUNDS_SQL = """
SELECT * REPLACE (if(price < 0, -quantity, quantity) AS quantity, abs(price) AS price) FROM stg_sales
"""


def update_from_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and non-positive prices in staged sales with the catalog's list price."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return warehouse.publish(
        REPAIRED_SALES,
        cleansing.repair_prices(inputs.stg_sales, inputs.product_catalog),
    )


UPDATE_FROM_JOIN_SQL = """
SELECT * EXCLUDE (listed) REPLACE (if(repaired, listed, price) AS price)
FROM (
    SELECT *, coalesce(price <= 0, true) AND listed IS NOT NULL AS repaired
    FROM stg_sales LEFT JOIN (
        SELECT product_id, max(list_price) AS listed FROM product_catalog WHERE list_price > 0 GROUP BY product_id
    ) USING (product_id)
)
"""
