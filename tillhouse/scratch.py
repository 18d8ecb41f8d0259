"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import TemporaryHadoopDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dirs: ContextVar[list[TemporaryHadoopDirectory] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate data. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the scratch root. It is retained until the application ends."""
    return TemporaryHadoopDirectory(
        spark, get_scratch_root(spark), f"tillhouse-{purpose}"
    ).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates the lineage, makes samples and generated IDs stable, and gives the planner accurate size statistics.
    The data is retained until the enclosing `scratch_scope` or the application ends.
    """
    return _store(df, _scoped_scratch_dirs.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, and each step's shuffle files once its output is written."""
    scratch_dirs: list[TemporaryHadoopDirectory] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete its intermediate data."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope_dirs = _scoped_scratch_dirs.get()
        with scratch_scope():
            return _store(operator(*args, **kwargs), outer_scope_dirs)

    return wrapper


def _store(
    df: DataFrame, scope_dirs: list[TemporaryHadoopDirectory] | None
) -> DataFrame:
    spark = df.sparkSession
    scratch_dir = TemporaryHadoopDirectory(
        spark, get_scratch_root(spark), "tillhouse-step"
    )
    if scope_dirs is not None:
        scope_dirs.append(scratch_dir)
    with (
        nullcontext() if _scoped_scratch_dirs.get() is None else _shuffle_cleanup(spark)
    ):
        df.write.parquet(f"{scratch_dir.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the duration of the block.

    Spark otherwise keeps a finished query's shuffle files until its plan is garbage-collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    if previous_value == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
