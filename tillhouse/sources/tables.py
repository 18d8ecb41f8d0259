"""Parquet tables with atomic, idempotent writes.

Spark's built-in overwrite deletes a table before writing the new data, and its append exposes partial writes.
Here every write goes to a new folder, which readers only see once a manifest lists it. Nothing is ever deleted, so a
job can overwrite a table that it is reading from. Each table supports only one writing job at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import HadoopDirectory
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.skew import repartition_by_keys, estimate_partition_count
from tillhouse.sources.manifests import Batch, Manifest, WriteResult, format_version
from tillhouse.sources.specs import Field, TableSpec

Partitions = Collection[int | None]

# Write folders use Hive-style partition naming, which lets Spark read any number of them in one scan.
_WRITE = "write"
# Writes are often skewed toward one partition, so each partition is salted into this many slices. Adaptive query
# execution then splits or coalesces them into files of the advisory size.
_SLICES = 4
# Suffixes for folders of retracted rows (tombstones) and folders produced by compaction.
_RETRACTED = "-retracted"
_COMPACTED = "-compacted"


class Table:
    """A versioned Parquet table. An unpartitioned table is treated as having the single partition None."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._clock = clock
        self._log = HadoopDirectory(spark, f"{path}/_manifests")
        self._writing = Lock()

    def manifest(self) -> Manifest:
        return Manifest.latest(self._log)

    def partitions(self) -> set[int | None]:
        """Return the non-empty partitions."""
        return set(self.manifest().folders.values())

    def is_empty(self) -> bool:
        return not self.partitions()

    def write_of(self, batch: Batch) -> WriteResult | None:
        """Return the latest write from this batch's source, or None if the batch has not been committed."""
        return self.manifest().write_of(batch)

    def read(
        self,
        partitions: Partitions | None = None,
        *,
        version: int | None = None,
        fold: bool = True,
    ) -> DataFrame:
        """Read the latest snapshot, or the one at `version`. If `partitions` is set, only their folders are listed.

        With `fold=False`, a summary table returns its unmerged partial aggregates: one row per group per write.
        """
        manifest = (
            self.manifest() if version is None else Manifest.load(self._log, version)
        )
        folders = {
            name: part
            for name, part in manifest.folders.items()
            if partitions is None or part in partitions
        }
        df = self._scan(
            [name for name in folders if _RETRACTED not in name],
            manifest,
            with_version=True,
        )
        if retractions := [name for name in folders if _RETRACTED in name]:
            key = self.spec.row_key
            retracted_df = self._scan(retractions, manifest, with_version=True)
            tombstones_df = retracted_df.groupBy(F.col(key).alias("_key")).agg(
                F.max("_version").alias("_retracted_in")
            )
            df = df.join(
                tombstones_df,
                F.expr(f"{key} = _key AND _version < _retracted_in"),
                "left_anti",
            )
        if fold and self.spec.fold and len(set(folders.values())) < len(folders):
            return self.conform(
                self.spec.fold(
                    repartition_by_keys(df, self.spec.grain) if self.spec.grain else df
                )
            )
        return df.drop("_version")

    def read_written(self, result: WriteResult) -> DataFrame:
        """Read the rows stored by one write, even if they have since been replaced."""
        return self._scan([result.folder] if result.rows else [], self.manifest())

    def changes_of(self, version: int) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the (removed, added) rows of a version, with None for a side that has no rows."""
        before = Manifest.load(self._log, version - 1)
        after = Manifest.load(self._log, version)
        new_folders = [name for name in after.folders if name not in before.folders]
        if any(_COMPACTED in name for name in new_folders):
            return None, None
        retractions, additions = (
            [name for name in new_folders if (_RETRACTED in name) == flag]
            for flag in (True, False)
        )
        added_df = self._scan(additions, after) if additions else None
        if replaced_partitions := {
            part for name, part in before.folders.items() if name not in after.folders
        }:
            return self.read(replaced_partitions, version=version - 1), added_df
        return self._scan(retractions, after) if retractions else None, added_df

    def conform(self, df: DataFrame) -> DataFrame:
        return self.spec.conform(df, self._clock())

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        key_order: Sequence[str] = (),
    ) -> WriteResult:
        """Append rows, filling missing surrogate keys with unique values above the table's high-water mark.

        By default, key generation needs no shuffle and may leave gaps. With `key_order`, keys are consecutive and
        ordered by those columns, at the cost of a sort.
        """
        return self._write(df, lambda partition: False, batch, key_order=key_order)

    def correct(
        self, retracted: DataFrame, df: DataFrame, batch: Batch | None = None
    ) -> WriteResult:
        """Atomically retract existing rows and append `df`, without rewriting any data files.

        `retracted` must contain each row's `row_key` and the values that determine its partition.
        """
        if not self.spec.row_key:
            raise ValueError(f"{self.spec.name} declares no row key to retract rows by")
        return self._write(df, lambda partition: False, batch, retracted=retracted)

    def compact(
        self, min_pieces: int = 1, rows_per_file: int = 1_000_000
    ) -> WriteResult | None:
        """Compact each partition that has gained at least `min_pieces` folders since its last compaction.

        Retractions and aggregate merges are materialized. Rows, keys and batch idempotency are preserved.
        Returns None if no partition needs compaction.
        """
        manifest = self.manifest()
        folder_counts = Counter(
            part for name, part in manifest.folders.items() if _COMPACTED not in name
        )
        if not (
            to_compact := {
                partition
                for partition, count in folder_counts.items()
                if count >= min_pieces
            }
        ):
            return None
        partition = (
            F.col(self.spec.partition_by) if self.spec.partition_by else F.lit(0)
        )
        stored_df = self._scan(
            [name for name, part in manifest.folders.items() if part in to_compact],
            manifest,
        )
        partition_files_df = stored_df.select(
            partition.alias("partition"), F.input_file_name().alias("file")
        )
        target_file_count = F.expr(
            f"greatest(1, least(count(*) DIV {rows_per_file}, count(DISTINCT file)))"
        )
        file_counts = (
            partition_files_df.groupBy("partition").agg(target_file_count).collect()
        )
        num_files = F.create_map(
            *[F.lit(value).cast("long") for pair in file_counts for value in pair]
        )[partition]
        df = self.read(to_compact).repartition(
            partition, F.pmod(F.xxhash64(*self._slice_columns()), num_files)
        )
        return self._write(
            df, lambda part: part in to_compact, None, is_compaction=True
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> WriteResult:
        """Overwrite the entire table with `df`."""
        return self._write(df, lambda partition: True, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions,
        batch: Batch | None = None,
        *,
        kept: DataFrame | None = None,
    ) -> WriteResult:
        """Atomically drop the given partitions and append `df`, whose rows may belong to any partition.

        `kept` contains existing rows to retain. They are written as is, so they should not have been shuffled.
        """
        return self._write(
            df, lambda partition: partition in partitions, batch, kept=kept
        )

    def add_fields(self, *fields: Field) -> None:
        """Add columns without rewriting any data. Existing rows are backfilled on read with each column's default."""
        with self._writing:
            manifest = self.manifest()
            version = manifest.version + 1
            defaults = {field.name: field.default_at(self._clock()) for field in fields}
            new_backfills = {
                name: [version, str(value)]
                for name, value in defaults.items()
                if value is not None
            }
            replace(
                manifest,
                version=version,
                backfills={**new_backfills, **manifest.backfills},
            ).publish(self._log)
            self.spec = self.spec.extended(
                *[field for field in fields if field.name not in self.spec.columns]
            )

    def _scan(
        self, folders: Sequence[str], manifest: Manifest, with_version: bool = False
    ) -> DataFrame:
        columns = [
            *self.spec.columns,
            *[f"substring_index({_WRITE}, '-', 1) AS _version"] * with_version,
        ]
        if not folders:
            nulls = [
                f"CAST(NULL AS {field.type}) AS {field.name}"
                for field in self.spec.fields
            ]
            return (
                self.spark.range(0)
                .where("false")
                .selectExpr(*nulls, f"'' AS {_WRITE}")
                .selectExpr(*columns)
            )
        reader = self.spark.read.schema(f"{self.spec.ddl}, {_WRITE} string").option(
            "basePath", self.path
        )
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        for field in self.spec.fields:
            if field.name in manifest.backfills:
                version, value = manifest.backfills[field.name]
                backfilled = F.when(
                    F.col(_WRITE) < format_version(version),
                    F.lit(value).cast(field.type),
                )
                df = df.withColumn(field.name, backfilled.otherwise(F.col(field.name)))
        return df.selectExpr(*columns)

    def _write(
        self,
        df: DataFrame,
        is_replaced: Callable[[int | None], bool],
        batch: Batch | None,
        *,
        key_order: Sequence[str] = (),
        kept: DataFrame | None = None,
        retracted: DataFrame | None = None,
        is_compaction: bool = False,
    ) -> WriteResult:
        with self._writing:
            manifest = self.manifest()
            if batch and (previous_result := manifest.write_of(batch)):
                return previous_result
            version = manifest.version + 1
            folder = f"{_WRITE}={format_version(version)}-{uuid4().hex[:12]}{_COMPACTED if is_compaction else ''}"
            prepared_df = (
                df
                if is_compaction
                else self._arrange(df, (manifest.last_key or 0) + 1, key_order)
            )
            stats = self._save(
                prepared_df if kept is None else kept.unionByName(prepared_df), folder
            )

            result = WriteResult(version, folder, stats["rows"])
            folders = {
                name: partition
                for name, partition in manifest.folders.items()
                if not is_replaced(partition)
            }
            folders |= self._filled(folder, stats)
            if retracted is not None:
                retraction_stats = self._save(
                    self._arrange(retracted, 0, ()), folder + _RETRACTED
                )
                folders |= self._filled(folder + _RETRACTED, retraction_stats)
            manifest.after(result, batch, folders, stats.get("last_key")).publish(
                self._log
            )
            return result

    def _arrange(
        self, df: DataFrame, next_key: int, key_order: Sequence[str]
    ) -> DataFrame:
        """Conform new rows to the schema, repartition them for writing and assign surrogate keys."""
        df = self.conform(df)
        key = self.spec.surrogate_key
        if key_order:
            df = number_rows(df.drop(key), key, key_order, next_key)
        if self.spec.partition_by and self.spec.gather:
            df = self._gather(df)
        if key:
            # Generate keys in the write task so that they stay unique when a task is retried.
            df = df.withColumn(
                key, F.coalesce(key, F.monotonically_increasing_id() + next_key)
            )
        return df

    def _gather(self, df: DataFrame) -> DataFrame:
        """Shuffle each partition's rows into a few tasks. Large summaries are range-partitioned to keep sorts small."""
        if self.spec.grain and (num_tasks := estimate_partition_count(df)):
            return df.repartitionByRange(
                num_tasks, self.spec.partition_by, *self.spec.grain
            )
        salt = F.pmod(F.xxhash64(*self._slice_columns()), F.lit(_SLICES))
        rebalanced_df = df.withColumn("_slice", salt).hint(
            "rebalance", self.spec.partition_by, "_slice"
        )
        return rebalanced_df.drop("_slice")

    def _slice_columns(self) -> Sequence[str]:
        """Return the columns to hash so that rows differing only in the last sort column share a file."""
        return self.spec.sort_by[:-1] or self.spec.columns

    def _filled(self, folder: str, stats: dict) -> dict[str, int | None]:
        """Map each non-empty output folder of a write to its partition value."""
        if self.spec.partition_by:
            return {
                f"{folder}/{self.spec.partition_by}={value}": value
                for value in stats["partitions"]
            }
        return {folder: None} if stats["rows"] else {}

    def _save(self, df: DataFrame, folder: str) -> dict:
        """Write `df` and return statistics for the manifest, observed during the write to avoid a second scan."""
        key = self.spec.surrogate_key
        partition_column = self.spec.partition_by
        metrics = [F.count("*").alias("rows")]
        if key:
            metrics.append(F.max(key).alias("last_key"))
        if partition_column:
            metrics.append(F.collect_set(partition_column).alias("partitions"))
        observation = Observation()
        df = df.selectExpr(*self.spec.columns).observe(observation, *metrics)
        partition_by = [partition_column] if partition_column else []
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return observation.get
