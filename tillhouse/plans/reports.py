"""Revenue reports over the staged sales of known products."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import reports
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import staged_sales
from tillhouse.sources.inputs import Inputs


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units sold per month."""
    return reports.monthly_totals(staged_sales(Inputs(spark, data_dir))).drop(
        "sales_rows"
    )


MONTHLY_REPORT_SQL = f"""
SELECT year(day)::INT AS year, month(day)::INT AS month, sum(amount)::DECIMAL(20,2) AS revenue,
       sum(quantity)::BIGINT AS total_units_sold
FROM {sql.SALES} GROUP BY ALL
"""


def sales_by_category_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by product category as of the sale date."""
    inputs = Inputs(spark, data_dir)
    return reports.by_category_as_sold(staged_sales(inputs), inputs.dim_product)


SALES_BY_CATEGORY_AS_SOLD_SQL = f"""
SELECT year(day)::INT AS year, month(day)::INT AS month, category, {sql.SALES_TOTALS}
FROM (
    SELECT *, (
        SELECT {sql.normalize_text("d.category")} AS name FROM dim_product AS d
        WHERE d.product_id = sales.product_id
          AND coalesce(effective_date, '-infinity') <= day AND day < coalesce(expiration_date, 'infinity')
        ORDER BY effective_date DESC NULLS LAST, name DESC NULLS LAST LIMIT 1
    ) AS category
    FROM {sql.SALES} WHERE day IS NOT NULL
)
GROUP BY ALL
"""


def supplier_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's quarterly sales with the revenue for the same quarter of the prior year."""
    inputs = Inputs(spark, data_dir)
    return reports.by_supplier_and_quarter(
        staged_sales(inputs), inputs.dim_product, inputs.dim_supplier
    )


SUPPLIER_QUARTERLY_REVENUE_SQL = f"""
WITH quarters AS (
    SELECT supplier_id, year(day)::INT AS year, quarter(day)::INT AS quarter,
           count(DISTINCT product_id) AS products_sold, {sql.SALES_TOTALS}
    FROM {sql.SALES} LEFT JOIN (
        SELECT product_id, max(supplier_id) AS supplier_id FROM dim_product WHERE is_current GROUP BY product_id
    ) USING (product_id)
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT q.supplier_id, q.year, q.quarter,
       (SELECT max(supplier_name) FROM dim_supplier WHERE is_current AND supplier_id = q.supplier_id) AS supplier_name,
       q.products_sold, q.revenue, q.units, earlier.revenue AS revenue_year_before
FROM quarters AS q LEFT JOIN quarters AS earlier
  ON earlier.supplier_id IS NOT DISTINCT FROM q.supplier_id AND earlier.quarter = q.quarter
 AND earlier.year = q.year - 1
"""


def sales_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into a cube over quarter, store location and product category, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return reports.star_rollup(
        staged_sales(inputs), inputs.dim_product, inputs.dim_store
    )


SALES_STAR_ROLLUP_SQL = f"""
SELECT grouping(quarter_start, location, category)::INT AS total_level, quarter_start, location, category,
       {sql.SALES_TOTALS}
FROM (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, {sql.normalize_text("location")} AS location, category,
           amount, quantity
    FROM {sql.SALES} LEFT JOIN dim_store USING (store_id) LEFT JOIN (
        SELECT product_id, max({sql.normalize_text("category")}) AS category FROM dim_product WHERE is_current GROUP BY ALL
    ) USING (product_id)
)
GROUP BY CUBE (quarter_start, location, category) HAVING count(*) > 0
"""


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five products with the highest revenue in each store and month."""
    inputs = Inputs(spark, data_dir)
    return reports.top_products(staged_sales(inputs), inputs.dim_store)


TOP_PRODUCTS_PER_STORE_SQL = f"""
SELECT store_id, year, month,
       (row_number() OVER (PARTITION BY store_id, year, month ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
       store_name, product_id, revenue, units
FROM (
    SELECT store_id, year(day)::INT AS year, month(day)::INT AS month, product_id, {sql.SALES_TOTALS}
    FROM {sql.SALES} WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
) JOIN dim_store USING (store_id)
QUALIFY revenue_rank <= 5
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue, to prioritize inventory control."""
    return reports.abc_classes(staged_sales(Inputs(spark, data_dir)))


PRODUCT_ABC_CLASSES_SQL = f"""
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_revenue - revenue < total * 0.80 THEN 'A'
            WHEN cumulative_revenue - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, revenue, row_number() OVER ranking AS revenue_rank,
           (sum(revenue) OVER ranking)::DECIMAL(20,2) AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM (SELECT product_id, {sql.SALES_TOTALS} FROM {sql.SALES} GROUP BY ALL) WHERE revenue > 0
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
"""
