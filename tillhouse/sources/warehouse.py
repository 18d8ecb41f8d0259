"""Manage stored tables under one root folder, with a shared clock for write timestamps."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.manifests import Batch, WriteResult
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.tables import Table


class Warehouse:
    """The tables under `root`, which must be reachable from every executor. Tables are initially empty."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, as_of: datetime) -> "Warehouse":
        """Create an empty warehouse that lasts until the application exits, with its clock frozen at `as_of`."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), lambda: as_of)

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse with no cached state, as after an application restart."""
        return Warehouse(self.spark, self.root, self.clock)

    def table(self, spec: TableSpec) -> Table:
        # Concurrent jobs must share one instance per table, because its lock serializes their appends.
        if spec.name not in self._tables:
            self._tables.setdefault(
                spec.name,
                Table(self.spark, f"{self.root}/{spec.name}", spec, self.clock),
            )
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table has ever been written, even with zero rows."""
        return self.table(spec).manifest().version > 0

    def read_or(self, spec: TableSpec, initial_df: DataFrame) -> DataFrame:
        """Read the table, or return `initial_df` if it has never been written."""
        return self.read(spec) if self.has(spec) else initial_df

    def version_before(self, spec: TableSpec, batch: Batch) -> int:
        """Return the table version preceding a batch, whether or not the batch has been committed."""
        manifest = self.table(spec).manifest()
        result = manifest.write_of(batch)
        return result.version - 1 if result else manifest.version

    def read_before(self, spec: TableSpec, batch: Batch) -> DataFrame:
        return self.table(spec).read(version=self.version_before(spec, batch))

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)

    def set_aside(
        self,
        quarantine: TableSpec,
        df: DataFrame,
        reason: str,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Append rows to a quarantine table, all with the same rejection reason."""
        return self.table(quarantine).append(
            df.withColumn("reasons", F.lit(reason)), batch
        )
