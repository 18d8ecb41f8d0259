"""Maintain supplier SCD history from a stream of daily extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.jobs.dimensions import SUPPLIER_SCD_CONFIG
from tillhouse.operators.history import ScdHistory
from tillhouse.sources.catalog import DIM_SUPPLIER
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import build_stream_writer


def keep_supplier_history(
    warehouse: Warehouse, stg_suppliers: DataFrame, dim_supplier: DataFrame
) -> DataStreamWriter:
    """Merge each daily extract, effective on its date, into the stored dimension, which is seeded from `dim_supplier`.

    Days must arrive in order and must not be split across micro-batches. A micro-batch may contain any number of days,
    so a backlog takes a single merge and produces the same history as merging one day at a time.
    """
    table = warehouse.table(DIM_SUPPLIER)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        history = ScdHistory(
            warehouse.read_or(DIM_SUPPLIER, dim_supplier), SUPPLIER_SCD_CONFIG
        )
        table.replace(history.merge_by_day(batch_df), batch)

    return build_stream_writer(stg_suppliers, table, write_batch)
