"""Read file streams and write each micro-batch to a stored table exactly once.

The jobs use no Spark state store or watermark. A sale may arrive months late or be dated in the future, so state
could never be evicted. The stored table holds the state instead, and each micro-batch only appends to it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.scratch import scratch_scope
from tillhouse.sources.manifests import Batch
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.tables import Table

PIECES_BEFORE_COMPACTION = 16


def read_file_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, using the declared schema."""
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def build_stream_writer(
    stream: DataFrame, sink: Table, write_batch: Callable[[DataFrame, Batch], object]
) -> DataStreamWriter:
    """Build a writer that calls `write_batch` for each micro-batch. The callback must pass the batch to every write.

    After a crash Spark replays the last micro-batch, and tables that already committed it skip it. The checkpoint is
    stored in the sink's folder, because neither is valid without the other.

    To let the query run indefinitely, each micro-batch deletes its scratch files and compacts eligible partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, Batch(f"stream into {sink.spec.name}", batch_id))
        sink.compact(PIECES_BEFORE_COMPACTION)

    return stream.writeStream.option(
        "checkpointLocation", f"{sink.path}/_progress"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. To run continuously, call `start` on the writer instead."""
    writer.trigger(availableNow=True).start().awaitTermination()
