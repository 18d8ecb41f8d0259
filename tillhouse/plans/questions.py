"""Common queries over the input tables. Each uses one relational operation, so they also serve as examples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import TOTAL_MONEY_TYPE, percentage
from tillhouse.functions.text import fold, normalize_constant, text_equals_any
from tillhouse.functions.values import holds, literal
from tillhouse.jobs.audit import FAILED, SUCCESS, WARNING, get_successful_runs
from tillhouse.jobs.cleansing import CATEGORY_ALIASES
from tillhouse.jobs.dimensions import get_activity_dates
from tillhouse.jobs.inventory import SHELF, current_stock
from tillhouse.jobs.sales import PRODUCT_KEY, line_amount
from tillhouse.operators.lookups import lookup_join, semi_join, not_in, anti_join
from tillhouse.operators.picking import latest_per_key
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import DEFAULT_AS_OF
from tillhouse.sources.inputs import Inputs, create_literal_df

# Projections and filters


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged sale as a receipt line, with its amount."""
    return Inputs(spark, data_dir).stg_sales.select(
        F.col("transaction_id").alias("receipt"),
        "product_id",
        line_amount().cast(TOTAL_MONEY_TYPE).alias("amount"),
        F.lit("staging").alias("source"),
    )


RECEIPT_LINES_SQL = f"""
SELECT transaction_id AS receipt, product_id, {sql.AMOUNT}::DECIMAL(20,2) AS amount, 'staging' AS source FROM stg_sales
"""


def impossible_sales(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List sales staged before their sale date, future-dated, or with a nonzero quantity at a non-positive price."""
    has_invalid_date = (F.col("load_date") < F.col("sale_date")) | (
        F.col("sale_date") > literal(as_of)
    )
    has_invalid_price = (F.col("price") <= 0) & (F.col("quantity") != 0)
    return Inputs(spark, data_dir).stg_sales.where(has_invalid_date | has_invalid_price)


IMPOSSIBLE_SALES_SQL = f"""
SELECT * FROM stg_sales WHERE load_date < sale_date OR sale_date > {sql.CLOCK} OR (price <= 0 AND quantity <> 0)
"""


def troubled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job runs with a failed or warning status."""
    return Inputs(spark, data_dir).etl_audit.where(
        text_equals_any("status", FAILED, WARNING)
    )


TROUBLED_RUNS_SQL = f"SELECT * FROM etl_audit WHERE {sql.normalize_text('status')} IN ('failed', 'warning')"


def walk_in_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales that have a store ID but a null customer ID."""
    return Inputs(spark, data_dir).stg_sales.where(
        F.col("customer_id").isNull() & F.col("store_id").isNotNull()
    )


WALK_IN_SALES_SQL = (
    "SELECT * FROM stg_sales WHERE customer_id IS NULL AND store_id IS NOT NULL"
)


def phone_like_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged products whose category ends in "phone", all of which cleansing classifies as smartphones."""
    return Inputs(spark, data_dir).stg_products.where(fold("category").like("%phone"))


PHONE_LIKE_PRODUCTS_SQL = f"SELECT * FROM stg_products WHERE ends_with({sql.normalize_text('category')}, 'phone')"


def count_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inventory counts with a negative, zero or very large quantity; the others get a null remark."""
    quantity = F.col("quantity")
    remark = (
        F.when(quantity < 0, "negative")
        .when(quantity <= 0, "empty")
        .when(quantity >= 1000, "huge")
    )
    return Inputs(spark, data_dir).stg_inventory.select(
        "inventory_id", "quantity", remark.alias("remark")
    )


COUNT_PLAUSIBILITY_SQL = """
SELECT inventory_id, quantity,
       CASE WHEN quantity < 0 THEN 'negative' WHEN quantity = 0 THEN 'empty' WHEN quantity >= 1000 THEN 'huge' END
       AS remark
FROM stg_inventory
"""


def run_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job run's status to a log level."""
    level = (
        F.when(text_equals_any("status", SUCCESS), "info")
        .when(text_equals_any("status", FAILED), "error")
        .otherwise("warning")
    )
    return Inputs(spark, data_dir).etl_audit.select(
        "audit_id", "job_name", level.alias("level")
    )


RUN_SEVERITIES_SQL = f"""
SELECT audit_id, job_name,
       CASE {sql.normalize_text("status")} WHEN 'success' THEN 'info' WHEN 'failed' THEN 'error' ELSE 'warning' END AS level
FROM etl_audit
"""


def sales_awaiting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales staged since the last successful load ended; empty if no load has ever succeeded."""
    inputs = Inputs(spark, data_dir)
    watermark = get_successful_runs(inputs.etl_audit).agg(F.max("end_time")).scalar()
    return inputs.stg_sales.where(F.col("load_date") > watermark)


SALES_AWAITING_LOAD_SQL = f"""
SELECT * FROM stg_sales WHERE load_date > (SELECT max(end_time) FROM etl_audit WHERE {sql.IS_SUCCESSFUL_LOAD})
"""


def shelf_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of each store's counted products that were in stock at their latest inventory count."""
    stock = current_stock(Inputs(spark, data_dir).stg_inventory)
    store_totals = stock.groupBy("store_id").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("quantity_on_hand") > 0).alias("in_stock"),
    )
    return store_totals.withColumn(
        "availability_pct", percentage("in_stock", "products")
    )


SHELF_AVAILABILITY_SQL = f"""
WITH stock AS (FROM stg_inventory {sql.keep_greatest("product_id, store_id", "inventory_date", "inventory_id")}),
stores AS (SELECT store_id, count(*) AS products, count(*) FILTER (quantity > 0) AS in_stock FROM stock GROUP BY ALL)
SELECT *, {sql.rounded_divide("100 * in_stock", "products", 10, 4)} AS availability_pct FROM stores
"""

# Joins


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records for each known category alias, to show which cleansing rules are still needed."""
    pairs = [
        (category, normalize_constant(alias))
        for category, aliases in CATEGORY_ALIASES.items()
        for alias in aliases
    ]
    aliases = create_literal_df(spark, ["category", "alias"], pairs)
    category_counts = (
        Inputs(spark, data_dir)
        .stg_products.groupBy(fold("category").alias("alias"))
        .count()
    )
    record_count = F.coalesce("count", F.lit(0)).alias("records")
    return aliases.join(category_counts, "alias", "left").select(
        "category", "alias", record_count
    )


ALIAS_USAGE_SQL = f"""
SELECT aliases.*, (SELECT count(*) FROM stg_products AS s WHERE {sql.normalize_text("s.category")} = aliases.alias) AS records
FROM (
    VALUES ('Electronics', 'electronic'), ('Furniture', 'furn'), ('Furniture', 'office furniture'),
           ('Kitchen', 'kitchenware')
) AS aliases (category, alias)
"""


def counts_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory counts of known stores with each store's name and location."""
    inputs = Inputs(spark, data_dir)
    inventory = inputs.stg_inventory.select("inventory_id", *SHELF, "quantity")
    return lookup_join(inventory, inputs.dim_store, ["store_id"], "inner")


COUNTS_WITH_STORES_SQL = """
SELECT inventory_id, product_id, store_id, quantity, store_name, location
FROM stg_inventory JOIN dim_store USING (store_id)
"""


def reassigned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose latest staged record differs in supplier or category from their latest dimension version.

    Ties on effective date prefer the current version, then the latest expiration date, treating null as open-ended.
    """
    inputs = Inputs(spark, data_dir)
    columns = ["product_id", "supplier_id", "category"]
    recency = F.struct(
        "effective_date",
        holds("is_current"),
        F.isnull("expiration_date"),
        "expiration_date",
    )
    stored = latest_per_key(
        inputs.dim_product.select(*columns, recency.alias("recency")),
        PRODUCT_KEY,
        ["recency"],
    )
    staged = latest_per_key(
        inputs.stg_products.select(*columns, "load_date"), PRODUCT_KEY, ["load_date"]
    )
    has_changed = (stored.supplier_id != staged.supplier_id) | (
        fold(stored.category) != fold(staged.category)
    )
    return stored.join(
        staged, (stored.product_id == staged.product_id) & has_changed
    ).select(
        *[stored[name] for name in columns],
        *[staged[name].alias(f"staged_{name}") for name in columns[1:]],
    )


_VERSION_ORDER_KEYS = (
    "effective_date",
    "is_current IS TRUE",
    "coalesce(expiration_date, 'infinity')",
)
REASSIGNED_PRODUCTS_SQL = f"""
SELECT product_id, d.supplier_id, d.category, s.supplier_id AS staged_supplier_id, s.category AS staged_category
FROM (FROM dim_product {sql.keep_greatest("product_id", *_VERSION_ORDER_KEYS, "supplier_id", "category")}) AS d
JOIN (FROM stg_products {sql.keep_greatest("product_id", "load_date", "supplier_id", "category")}) AS s
USING (product_id)
WHERE d.supplier_id <> s.supplier_id OR {sql.normalize_text("d.category")} <> {sql.normalize_text("s.category")}
"""


def sales_with_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its customer's postal code, or null if no customer matches."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.stg_sales.select("transaction_id", "store_id", "customer_id")
    return lookup_join(
        sales, inputs.dim_customer.select("customer_id", "postal_code"), ["customer_id"]
    )


SALES_WITH_POSTAL_CODES_SQL = """
SELECT transaction_id, store_id, customer_id, postal_code FROM stg_sales LEFT JOIN dim_customer USING (customer_id)
"""


def catalog_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog rows of products with at least one staged sale."""
    inputs = Inputs(spark, data_dir)
    return semi_join(
        inputs.product_catalog,
        inputs.stg_sales.select(*PRODUCT_KEY).distinct(),
        PRODUCT_KEY,
    )


CATALOG_PRODUCTS_SOLD_SQL = "SELECT * FROM product_catalog WHERE product_id IN (SELECT product_id FROM stg_sales)"


def products_without_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product versions with no matching supplier, including those with a null supplier ID."""
    inputs = Inputs(spark, data_dir)
    return anti_join(inputs.dim_product, inputs.dim_supplier, ["supplier_id"])


PRODUCTS_WITHOUT_SUPPLIER_SQL = (
    "SELECT * FROM dim_product ANTI JOIN dim_supplier USING (supplier_id)"
)


def sales_of_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose product is missing from the dimension, excluding those with a null product ID."""
    inputs = Inputs(spark, data_dir)
    return not_in(inputs.stg_sales, inputs.dim_product, "product_id")


SALES_OF_UNKNOWN_PRODUCTS_SQL = "SELECT * FROM stg_sales WHERE product_id NOT IN (SELECT product_id FROM dim_product)"

# Aggregations, sorting and set operations


def store_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum staged revenue and units per store and year, including sales of unknown products."""
    return (
        Inputs(spark, data_dir)
        .stg_sales.groupBy("store_id", F.year("sale_date").alias("year"))
        .agg(
            F.sum(line_amount()).cast(TOTAL_MONEY_TYPE).alias("takings"),
            F.sum("quantity").alias("units"),
        )
    )


STORE_TAKINGS_SQL = f"""
SELECT store_id, year(sale_date)::INT AS year, sum({sql.AMOUNT})::DECIMAL(20,2) AS takings,
       sum(quantity)::BIGINT AS units
FROM stg_sales GROUP BY ALL
"""


def number_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged sales with a negative quantity."""
    return (
        Inputs(spark, data_dir)
        .stg_sales.where("quantity < 0")
        .agg(F.count("*").alias("returned_sales"))
    )


NUMBER_OF_RETURNS_SQL = (
    "SELECT count(*) AS returned_sales FROM stg_sales WHERE quantity < 0"
)


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the staged sales, in one scan."""
    sales = Inputs(spark, data_dir).stg_sales
    return sales.agg(
        *[F.count_if(F.col(name).isNull()).alias(name) for name in sales.columns]
    )


SALES_GAPS_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM stg_sales"


def last_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end time of the last successful sales load, or null if none has succeeded."""
    return get_successful_runs(Inputs(spark, data_dir).etl_audit).agg(
        F.max("end_time").alias("last_success")
    )


LAST_LOAD_TIME_SQL = f"SELECT max(end_time) AS last_success FROM etl_audit WHERE {sql.IS_SUCCESSFUL_LOAD}"


def assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct product and store pairs in the staged inventory."""
    return Inputs(spark, data_dir).stg_inventory.select(*SHELF).distinct()


ASSORTMENT_SQL = "SELECT DISTINCT product_id, store_id FROM stg_inventory"


def sorted_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the audit log by job, with failures first and then the newest runs first."""
    failures_first = F.when(text_equals_any("status", FAILED), 0).otherwise(1)
    return Inputs(spark, data_dir).etl_audit.orderBy(
        fold("job_name"), failures_first, F.desc("start_time"), "audit_id"
    )


SORTED_AUDIT_LOG_SQL = f"""
SELECT * FROM etl_audit
ORDER BY {sql.normalize_text("job_name")} NULLS FIRST, {sql.normalize_text("status")} IS DISTINCT FROM 'failed',
         start_time DESC NULLS LAST, audit_id
"""


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct dates with a sale or an inventory count."""
    inputs = Inputs(spark, data_dir)
    return get_activity_dates(inputs.stg_sales, inputs.stg_inventory)


ACTIVE_DAYS_SQL = """
SELECT sale_date::DATE AS date FROM stg_sales WHERE sale_date IS NOT NULL
UNION SELECT inventory_date::DATE FROM stg_inventory
"""
