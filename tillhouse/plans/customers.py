"""Customer plans. Email addresses are never returned or written unmasked."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import customers
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import staged_sales, create_sandbox
from tillhouse.sources.catalog import CUSTOMER_SPEND
from tillhouse.sources.inputs import Inputs


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the customer dimension, with email addresses masked."""
    return customers.build_analyst_view(Inputs(spark, data_dir).dim_customer)


MASK_EMAIL_SQL = (
    "SELECT * REPLACE (left(email, 1) || 'XXX@XXXX.com' AS email) FROM dim_customer"
)


def customer_spend_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an extract that summarizes each customer's purchases."""
    inputs, warehouse = create_sandbox(spark, data_dir)
    return warehouse.publish(
        CUSTOMER_SPEND,
        customers.summarize_customer_spend(staged_sales(inputs), inputs.dim_customer),
    )


CUSTOMER_SPEND_MASKED_SQL = f"""
SELECT customer_id, customer_name, email, count(product_id) AS sales_rows, count(DISTINCT store_id) AS stores_visited,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_spent, min(day) AS first_day, max(day) AS last_day
FROM ({MASK_EMAIL_SQL}) LEFT JOIN {sql.SALES} USING (customer_id) GROUP BY ALL
"""


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records, including transitive matches."""
    return customers.resolve_customer_identities(Inputs(spark, data_dir).dim_customer)


DUPLICATE_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE traits AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS first_id
    FROM (
        SELECT customer_id, [{sql.normalize_text("email")}] AS trait FROM dim_customer WHERE {sql.normalize_text("email")} <> ''
        UNION ALL
        SELECT customer_id, [{sql.normalize_text("customer_name")}, {sql.normalize_text("postal_code")}] FROM dim_customer
        WHERE {sql.normalize_text("customer_name")} <> '' AND {sql.normalize_text("postal_code")} <> ''
    )
),
links (one, other) AS (SELECT customer_id, first_id FROM traits UNION SELECT first_id, customer_id FROM traits),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
"""
