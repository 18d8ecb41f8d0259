"""Plans for inventory reporting and replenishment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import inventory
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import DEFAULT_AS_OF, TRADING_START_DATE
from tillhouse.sources.inputs import Inputs

_LATEST_COUNTS_SQL = f"""(
    SELECT * FROM stg_inventory {sql.keep_greatest("product_id, store_id", "inventory_date", "inventory_id")}
)"""
_CORRECTED_COUNTS_SQL = f"""(
    SELECT * FROM stg_inventory {sql.keep_greatest("product_id, store_id, inventory_date", "inventory_id")}
)"""


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product-store pairs whose latest inventory count is at or below the reorder level."""
    inputs = Inputs(spark, data_dir)
    return inventory.reorder_alerts(inputs.stg_inventory, inputs.dim_product)


REORDER_ALERTS_SQL = f"""
SELECT product_id, store_id, inventory_date AS counted_at, quantity AS quantity_on_hand, reorder_level,
       reorder_level::BIGINT - quantity AS shortfall
FROM {_LATEST_COUNTS_SQL} JOIN (
    SELECT product_id, max(reorder_level) AS reorder_level FROM dim_product WHERE is_current GROUP BY product_id
) USING (product_id)
WHERE quantity <= reorder_level
"""


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate days of cover for each product and store from its recent sales rate."""
    inputs = Inputs(spark, data_dir)
    return inventory.days_of_cover(inputs.stg_inventory, inputs.stg_sales, as_of.date())


STOCK_DAYS_OF_COVER_SQL = f"""
SELECT product_id, store_id, quantity AS quantity_on_hand, coalesce(units, 0)::BIGINT AS units_30_days, last_sold,
       {sql.rounded_divide("greatest(quantity, 0)::BIGINT * 30", "units", 14, 2)} AS days_of_cover
FROM {_LATEST_COUNTS_SQL} LEFT JOIN (
    SELECT product_id, store_id, sum(quantity) FILTER (sale_date >= DATE '2025-06-01') AS units,
           max(sale_date)::DATE AS last_sold
    FROM stg_sales WHERE quantity > 0 AND sale_date < DATE '2025-07-01' GROUP BY ALL
) USING (product_id, store_id)
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods for each product and store from inventory counts."""
    return inventory.stockouts(Inputs(spark, data_dir).stg_inventory)


STOCKOUT_EPISODES_SQL = f"""
SELECT *, (restocked_at::DATE - out_from::DATE)::INT AS days_out
FROM (
    SELECT product_id, store_id, min(inventory_date) AS out_from, max(inventory_date) AS last_empty_at,
           count(*) AS empty_counts, last(next_count ORDER BY inventory_date) AS restocked_at
    FROM (
        SELECT *, lead(inventory_date) OVER counts AS next_count,
               count(*) FILTER (quantity > 0) OVER counts AS episode
        FROM {_CORRECTED_COUNTS_SQL} WINDOW counts AS (PARTITION BY product_id, store_id ORDER BY inventory_date)
    )
    WHERE quantity <= 0 GROUP BY product_id, store_id, episode
)
"""


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive inventory counts with the sales between them to identify deliveries and shrinkage."""
    inputs = Inputs(spark, data_dir)
    return inventory.stock_movements(inputs.stg_inventory, inputs.stg_sales)


STOCK_MOVEMENT_RECONCILIATION_SQL = f"""
WITH periods AS (
    SELECT product_id, store_id, inventory_date AS from_time, lead(inventory_date) OVER counts AS to_time,
           quantity AS opening_quantity, lead(quantity) OVER counts AS closing_quantity
    FROM {_CORRECTED_COUNTS_SQL} WINDOW counts AS (PARTITION BY product_id, store_id ORDER BY inventory_date)
    QUALIFY to_time IS NOT NULL
)
SELECT *, closing_quantity::BIGINT - opening_quantity + units_sold AS unexplained_units
FROM (
    SELECT p.*, coalesce(sum(s.quantity), 0)::BIGINT AS units_sold
    FROM periods AS p LEFT JOIN stg_sales AS s
      ON s.product_id = p.product_id AND s.store_id = p.store_id AND from_time < sale_date AND sale_date <= to_time
    GROUP BY ALL
)
"""


def month_end_stock_value(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each store's stock on hand and its value at list price for every month end since trading began."""
    inputs = Inputs(spark, data_dir)
    return inventory.month_end_stock(
        inputs.stg_inventory, inputs.product_catalog, TRADING_START_DATE, as_of.date()
    )


MONTH_END_STOCK_VALUE_SQL = f"""
WITH months AS (SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS month_end FROM range(18) AS numbers (n)),
figures AS (
    SELECT * FROM stg_inventory JOIN months ON inventory_date::DATE <= month_end
    {sql.keep_greatest("product_id, store_id, month_end", "inventory_date", "inventory_id")}
),
prices AS (SELECT product_id, max(list_price) AS price FROM product_catalog GROUP BY product_id)
SELECT store_id, month_end, count(*) AS products, sum(quantity)::BIGINT AS units_on_hand,
       coalesce(sum({sql.AMOUNT}), 0)::DECIMAL(20,2) AS stock_value,
       count(*) FILTER (price IS NULL) AS unpriced_products
FROM figures LEFT JOIN prices USING (product_id) GROUP BY ALL
"""


def stock_replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan replenishment of low stock, using transfers from stores with a surplus first and then supplier orders."""
    inputs = Inputs(spark, data_dir)
    return inventory.replenishment_plan(
        inputs.stg_inventory, inputs.dim_product, inputs.dim_store
    )


STOCK_REPLENISHMENT_PLAN_SQL = f"""
WITH shelves AS (
    SELECT product_id, store_id, supplier_id, quantity <= level AS is_low,
           abs(2 * level - greatest(quantity, 0)) AS gap,
           sum(gap) OVER (PARTITION BY product_id, is_low ORDER BY gap DESC, store_id) AS upto
    FROM {_LATEST_COUNTS_SQL} JOIN dim_store USING (store_id) JOIN (
        SELECT product_id, max(reorder_level)::BIGINT AS level, max(supplier_id) AS supplier_id
        FROM dim_product WHERE is_current GROUP BY ALL
    ) USING (product_id)
    WHERE level > 0 AND (quantity <= level OR quantity > 2 * level)
),
transfers AS (
    SELECT product_id, n.store_id AS to_store_id, s.store_id AS from_store_id, 'transfer' AS action,
           NULL::BIGINT AS supplier_id,
           (least(n.upto, s.upto) - greatest(n.upto - n.gap, s.upto - s.gap))::BIGINT AS units
    FROM shelves AS n JOIN shelves AS s USING (product_id) WHERE n.is_low AND NOT s.is_low AND units > 0
)
FROM transfers
UNION ALL
SELECT n.product_id, store_id, NULL, 'order', n.supplier_id, (gap - coalesce(sum(units), 0))::BIGINT AS missing
FROM shelves AS n LEFT JOIN transfers AS t ON t.product_id = n.product_id AND to_store_id = store_id
WHERE is_low GROUP BY n.product_id, store_id, n.supplier_id, gap HAVING missing > 0
"""
