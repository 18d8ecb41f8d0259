"""Helpers for running NumPy and Arrow code on size-limited batches in Spark's Python workers."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.folders import HadoopDirectory
from tillhouse.llm.corpus import named
from tillhouse.scratch import create_scratch_dir

# A kernel takes a record batch and returns its output columns by name.
type Kernel = Callable[[pa.RecordBatch], dict[str, object]]

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 512 * 1024
_SLICE_ROWS = 1024
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make Tillhouse importable on the executors, unless it was loaded from an archive passed to spark-submit."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = HadoopDirectory(spark, create_scratch_dir(spark, "library"))
    scratch_dir.publish_bytes("tillhouse-library.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/tillhouse-library.zip")
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns by name."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to a DataFrame with a `text` column. The kernel may return any number of rows."""
    return map_batches(df, lambda batches: map(kernel, slice_batches(batches)), schema)


def compute_columns(
    spark: SparkSession, kernel: Kernel, schema: str, **inputs: Column
) -> dict[str, Column]:
    """Return the output columns of a kernel that emits one row per input row. Slices are sized by the first input.

    Only the input columns are sent to Python, and the kernel runs once regardless of how many outputs are used.
    """
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    size_column = next(iter(inputs))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), size_column
        ):
            yield pa.record_batch(kernel(batch), arrow_schema).to_struct_array()

    result = F.arrow_udf(apply_kernel, schema)(F.struct(*named(inputs)))
    return {name: result[name] for name in arrow_schema.names}


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices by the byte or list length of `column`. An oversized row is never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = np.maximum(lengths.fill_null(0).to_numpy(), _SLICE_BYTES // _SLICE_ROWS)
        _, starts, counts = np.unique(
            np.cumsum(sizes) // _SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts.tolist(), counts.tolist())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by `key` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
