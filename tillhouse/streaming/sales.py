"""Streaming queries over staged sales. Each function returns a stream writer for `run_available_now` or `start`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import hour_start
from tillhouse.functions.values import holds, indicator
from tillhouse.jobs.checks import has_unknown_product, preaggregate_sales
from tillhouse.jobs.sales import TRANSACTION_KEY, Sales, has_valid_values, is_fresh
from tillhouse.jobs.sales_loads import NO_TRANSACTION_ID, append_sales, loadable_sales
from tillhouse.jobs.summaries import store_day_totals
from tillhouse.operators.lookups import prefilter_by_batch
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import (
    DAILY_TOTALS,
    DISTINCT_SALES,
    FACT_SALES,
    QUALITY_MONITOR,
    QUARANTINED_SALES,
)
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import PIECES_BEFORE_COMPACTION, build_stream_writer


def load_fact(
    warehouse: Warehouse, stg_sales: DataFrame, dim_product: DataFrame
) -> DataStreamWriter:
    """Append incoming sales of known products to the fact table. The result matches a full load of the same files."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_sales(warehouse, loadable_sales(batch_df, dim_product), batch)

    return build_stream_writer(
        stg_sales.drop("customer_id", "load_date"),
        warehouse.table(FACT_SALES),
        write_batch,
    )


def drop_resends(warehouse: Warehouse, stg_sales: DataFrame) -> DataStreamWriter:
    """Deduplicate sales, no matter how late a duplicate arrives. Corrections are stored as separate records.

    Sales without a transaction ID cannot be deduplicated and are quarantined.
    """
    table = warehouse.table(DISTINCT_SALES)
    # Struct equality compares fields null-safely.
    sale_struct = F.struct(*DISTINCT_SALES.data_columns).alias("sale")

    def append_new_sales(batch_df: DataFrame, batch: Batch) -> None:
        keyed_df = batch_df.where("transaction_id IS NOT NULL")
        # A duplicate has the same sale date as the original, so only read the days present in this batch.
        days = [
            day
            for (day,) in table.conform(keyed_df.drop("load_date"))
            .select("sale_day")
            .distinct()
            .collect()
        ]
        existing_df = table.read({day // 100 for day in days}).where(
            F.col("sale_day").isin(days)
        )
        seen_df = prefilter_by_batch(keyed_df, existing_df, TRANSACTION_KEY).select(
            sale_struct
        )
        table.append(
            keyed_df.select(sale_struct)
            .distinct()
            .join(seen_df, "sale", "left_anti")
            .select("sale.*"),
            batch,
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        missing_id_df = batch_df.where("transaction_id IS NULL")
        run_concurrently(
            warehouse.spark,
            lambda: append_new_sales(batch_df, batch),
            lambda: warehouse.set_aside(
                QUARANTINED_SALES, missing_id_df, NO_TRANSACTION_ID, batch
            ),
        )
        warehouse.table(QUARANTINED_SALES).compact(PIECES_BEFORE_COMPACTION)

    return build_stream_writer(stg_sales, table, write_batch)


def keep_daily_totals(
    warehouse: Warehouse, stg_sales: DataFrame, dim_product: DataFrame
) -> DataStreamWriter:
    """Update sales totals per day, product and store. Late-arriving sales always count toward their sale date."""
    table = warehouse.table(DAILY_TOTALS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(store_day_totals(Sales.staged(batch_df, dim_product)), batch)

    return build_stream_writer(
        stg_sales.select("product_id", "store_id", "sale_date", "quantity", "price"),
        table,
        write_batch,
    )


def monitor_quality(
    warehouse: Warehouse, stg_sales: DataFrame, dim_product: DataFrame
) -> DataStreamWriter:
    """Count unknown products, non-positive values and stale rows per hour of arrival."""
    table = warehouse.table(QUALITY_MONITOR)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            QUALITY_MONITOR.fold(_build_hourly_quality_counts(batch_df, dim_product)),
            batch,
        )

    return build_stream_writer(
        stg_sales.select("product_id", "sale_date", "quantity", "price", "load_date"),
        table,
        write_batch,
    )


def _build_hourly_quality_counts(
    stg_sales: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return partial hourly quality counts. A null `sale_date` is stale; rows with a null `load_date` are skipped."""
    counts_df = preaggregate_sales(
        stg_sales.where("load_date IS NOT NULL"),
        dim_product,
        hour_start("load_date").alias("hour_start"),
        invalid_values=indicator(~has_valid_values()),
        stale_rows=indicator(~holds(is_fresh())),
    )
    return counts_df.select(
        "hour_start",
        F.col("records").alias("records_tested"),
        (F.col("records") * indicator(has_unknown_product())).alias("unknown_products"),
        "invalid_values",
        "stale_rows",
    )
