"""Maintain current stock levels from a stream of inventory counts that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.jobs.inventory import (
    COUNT_ORDER,
    SHELF,
    needs_reorder,
    reorder_levels,
    stock_counts,
)
from tillhouse.jobs.sales import PRODUCT_KEY
from tillhouse.scratch import materialize
from tillhouse.sources.catalog import STOCK_LEVELS
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import build_stream_writer


def keep_stock_levels(
    warehouse: Warehouse, stg_inventory: DataFrame, dim_product: DataFrame
) -> DataStreamWriter:
    """Maintain the latest count and reorder flag per product and store. An older count never replaces a newer one."""
    table = warehouse.table(STOCK_LEVELS)
    reorder_levels_df = materialize(reorder_levels(dim_product))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_count = F.max(F.struct(*COUNT_ORDER, "quantity_on_hand")).alias("latest")
        latest_df = batch_df.groupBy(*SHELF).agg(
            latest_count, F.count("*").alias("counts_seen")
        )
        stock_df = latest_df.select(*SHELF, "latest.*", "counts_seen").join(
            reorder_levels_df, PRODUCT_KEY, "left"
        )
        table.append(
            stock_df.withColumn("needs_reorder", needs_reorder()).drop("reorder_level"),
            batch,
        )

    return build_stream_writer(stock_counts(stg_inventory), table, write_batch)
