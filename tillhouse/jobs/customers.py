"""Customer views for analysts and identity resolution for duplicate customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import TOTAL_MONEY_TYPE
from tillhouse.functions.text import fold, mask_email
from tillhouse.jobs.sales import Sales
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import lookup_join
from tillhouse.scratch import materialize


def build_analyst_view(dim_customer: DataFrame, *, unmasked: bool = False) -> DataFrame:
    """Return customers with their email addresses masked, unless `unmasked` is set.

    This is a projection, not access control: the stored table needs its own file permissions.
    """
    return (
        dim_customer
        if unmasked
        else dim_customer.withColumn("email", mask_email("email"))
    )


def summarize_customer_spend(sales: Sales, dim_customer: DataFrame) -> DataFrame:
    """Summarize purchases for every customer, with email addresses masked. `sales` must include `customer_id`."""
    spend_df = (
        sales.where_not_null("customer_id")
        .rows("customer_id", "store_id", "sale_date", "total_amount")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sales_rows"),
            F.count_distinct("store_id").alias("stores_visited"),
            F.sum("total_amount").cast(TOTAL_MONEY_TYPE).alias("total_spent"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
        )
    )
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0))
        for name in ("sales_rows", "stores_visited", "total_spent")
    }
    customers_df = build_analyst_view(dim_customer).select(
        "customer_id", "customer_name", "email"
    )
    return customers_df.join(spend_df, "customer_id", "left").withColumns(
        zero_filled_cols
    )


def resolve_customer_identities(dim_customer: DataFrame) -> DataFrame:
    """Group customers that match, directly or transitively, on email address or on name and postal code.

    `group_id` is the smallest customer id in the group. Blank values never match. Customers that share a match key are
    linked to its smallest customer id rather than pairwise, and connected components runs only on those ids.
    """
    match_keys_df = _build_match_keys(dim_customer)
    key_stats_df = match_keys_df.groupBy("trait").agg(
        F.min("customer_id").alias("first"), F.count("*").alias("size")
    )
    matches_df = lookup_join(
        match_keys_df, key_stats_df.where("size > 1"), ["trait"], "inner"
    )
    edges_df = materialize(
        matches_df.groupBy("customer_id").agg(
            F.min("first").alias("node"), F.max("first").alias("other")
        )
    )

    components_df = lookup_join(
        edges_df.select("customer_id", "node"),
        connected_components(edges_df.select("node", "other")),
        ["node"],
    )
    members_df = materialize(
        components_df.select(
            "customer_id", F.coalesce("root", "node").alias("group_id")
        )
    )
    members_with_size_df = lookup_join(
        members_df, members_df.groupBy("group_id").count(), ["group_id"]
    )
    return dim_customer.join(members_with_size_df, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )


def _build_match_keys(dim_customer: DataFrame) -> DataFrame:
    """Return up to two rows per customer, each with a match key in `trait`: email, or name and postal code."""
    match_keys = F.array(
        F.array(fold("email")), F.array(fold("customer_name"), fold("postal_code"))
    )
    exploded_df = dim_customer.select(
        "customer_id", F.explode(match_keys).alias("trait")
    )
    # A null in the match key makes the predicate null, so those rows are filtered out too.
    return exploded_df.where(~F.array_contains("trait", ""))
