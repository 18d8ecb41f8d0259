"""Low-cost approximate profiling of large tables using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date, seconds_between
from tillhouse.functions.text import fold
from tillhouse.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_frequent_keys,
)

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000


def customer_sketches(stg_sales: DataFrame) -> DataFrame:
    """Return the count of sales with a customer id and an HLL sketch of those ids, per month and store."""
    customer_sales_df = stg_sales.where(
        "customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL"
    )
    return customer_sales_df.groupBy(
        F.trunc(cast_to_date("sale_date"), "month").alias("month_start"), "store_id"
    ).agg(
        F.count("*").alias("sales_rows"), distinct_sketch("customer_id").alias("sketch")
    )


def estimate_monthly_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and store from the sketches alone. Monthly totals have a null store id."""
    return sketches_df.groupingSets(
        [["month_start", "store_id"], ["month_start"]], "month_start", "store_id"
    ).agg(
        F.sum("sales_rows").alias("sales_rows"),
        distinct_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def profile_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null and non-null counts and an approximate distinct count for each column, in a single scan."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        sketch = distinct_sketch(fold(name) if dtypes[name] == "string" else name)
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_values"),
            F.count(name).alias("records_tested"),
            F.least(distinct_estimate(sketch), F.count(name)).alias("distinct_values"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def profile_staging_lag(stg_sales: DataFrame) -> DataFrame:
    """Profile sale-to-staging lag per store in whole seconds: exact count and maximum, and approximate quantiles."""
    timestamped_df = stg_sales.where("sale_date IS NOT NULL AND load_date IS NOT NULL")
    return (
        timestamped_df.select(
            "store_id",
            F.floor(seconds_between("sale_date", "load_date"))
            .cast("bigint")
            .alias("lag"),
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("records"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx(
                "lag", list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(LAG_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def find_frequent_products(
    stg_sales: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find products in at least `min_share` of sales with a non-null product id, without counting every product."""
    return find_frequent_keys(stg_sales, "product_id", min_share).withColumnRenamed(
        "key_rows", "estimated_rows"
    )
