"""Test helpers for building small DataFrames and comparing Spark results against DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators import skew
from tillhouse.sources import catalog
from tillhouse.sources.manifests import Manifest
from tillhouse.sources.specs import TableSpec

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crash_once(
    monkeypatch: pytest.MonkeyPatch, after_writing: TableSpec
) -> Iterator[None]:
    """Inject a failure immediately after a write to the given table is committed."""
    original_publish = Manifest.publish

    def publish_and_fail(manifest, log):
        original_publish(manifest, log)
        if Path(log.path).parent.name == after_writing.name:
            raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "publish", publish_and_fail)
        yield


def sale(transaction_id: int | None, **changes: object) -> dict:
    """Build a staging sales record from valid defaults, with optional column overrides."""
    defaults = (
        transaction_id,
        1,
        "2025-06-30 12:00:00",
        1,
        "2.50",
        1,
        None,
        "2025-06-30 12:05:00",
    )
    return {**dict(zip(catalog.STG_SALES.columns, defaults)), **changes}


def products(spark: SparkSession, *product_ids: int) -> DataFrame:
    return table(
        spark,
        catalog.DIM_PRODUCT,
        [{"product_id": product_id} for product_id in product_ids],
    )


def make_arrow_table(
    schema: TableSpec | str, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). Dates, times and decimals may be strings."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    parsed = [
        {
            name: _parse_value(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(parsed, arrow_schema)


def table(
    spark: SparkSession,
    schema: TableSpec | str,
    rows: Iterable[Sequence | Mapping] = (),
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        schema if isinstance(schema, str) else schema.ddl,
    )


def write_inputs(folder: Path, **rows_by_table: Iterable[Sequence | Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in catalog.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, ())),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_formatted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_rows`, but format dates, timestamps and decimals as strings."""
    rows = collect_rows(df, *columns)
    return [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in rows
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert collect_rows(actual) == collect_rows(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with settings(df.sparkSession, NO_COALESCING):
        partition_sizes = Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def small_tasks(spark: SparkSession, bytes_over_all_cores: int) -> Iterator[None]:
    """Treat tables above the given size as large, and configure far too few shuffle partitions for them."""
    bytes_per_task = bytes_over_all_cores // spark.sparkContext.defaultParallelism
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        patch.setattr(skew, "_HELD_BYTES_PER_TASK", bytes_per_task, raising=False)
        yield


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the highest task count among its Spark stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def generate_sales(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate staged sales of one unit at 2.50: 100 per product, one per day, round-robin across three stores."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id DIV 100 AS product_id",
        "id % 3 AS store_id",
        "CAST(DATE '2025-01-01' + CAST(id % 100 AS int) AS timestamp_ntz) AS sale_date",
        "1 AS quantity",
        "CAST(2.5 AS decimal(10,2)) AS price",
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in catalog.INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, with a small tolerance for doubles only."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = collect_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual, wanted in zip(actual_rows, expected_rows):
        assert actual == wanted or all(
            map(_is_close, actual, wanted)
        ), f"{actual} should be {wanted}"


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return actual == wanted


def _parse_value(value: object, dtype: pa.DataType) -> object:
    if not isinstance(value, str) or pa.types.is_string(dtype):
        return value
    if pa.types.is_decimal(dtype):
        return Decimal(value)
    return (
        date.fromisoformat(value)
        if pa.types.is_date(dtype)
        else datetime.fromisoformat(value)
    )
