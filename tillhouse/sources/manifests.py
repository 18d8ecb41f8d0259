"""Versioned manifest files that list the Parquet folders making up a table."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from tillhouse.folders import HadoopDirectory


class Batch(NamedTuple):
    """Idempotency key that makes a repeated write a no-op. Batch numbers must increase within a source."""

    source: str
    number: int

    def in_any_order(self) -> "Batch":
        """Return an equivalent batch that may arrive out of order. The table then tracks each number separately."""
        return Batch(f"{self.source} #{self.number}", self.number)


class WriteResult(NamedTuple):
    """The table version, output folder and row count of a committed write."""

    version: int
    folder: str
    rows: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table."""

    version: int = 0
    # Maps each active folder to its partition value, or to None if the table is unpartitioned.
    folders: dict[str, int | None] = field(default_factory=dict)
    # The highest surrogate key ever written to the table.
    last_key: int | None = None
    # Maps each batch source to its latest batch number, followed by that batch's `WriteResult` fields.
    batches: dict[str, list] = field(default_factory=dict)
    # Maps each added column to the version that added it and its backfill value for older rows.
    backfills: dict[str, list] = field(default_factory=dict)

    @classmethod
    def latest(cls, log: HadoopDirectory) -> "Manifest":
        """Load the latest manifest. Versions are contiguous, so a binary search avoids listing them all."""
        upper = 1
        while log.exists(_manifest_file_name(upper)):
            upper *= 2
        first_missing = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not log.exists(_manifest_file_name(n)),
        )
        return cls.load(log, first_missing - 1)

    @classmethod
    def load(cls, log: HadoopDirectory, version: int) -> "Manifest":
        return (
            cls(**json.loads(log.read_text(_manifest_file_name(version))))
            if version
            else cls()
        )

    def after(
        self,
        result: WriteResult,
        batch: Batch | None,
        folders: dict,
        last_key: int | None,
    ) -> "Manifest":
        """Build the next manifest from the folders active after a write and the highest surrogate key written."""
        return replace(
            self,
            version=result.version,
            folders=folders,
            last_key=max({self.last_key, last_key} - {None}, default=None),
            batches=(
                {**self.batches, batch.source: [batch.number, *result]}
                if batch
                else self.batches
            ),
        )

    def publish(self, log: HadoopDirectory) -> None:
        """Commit this version as the latest. Raises `FileExistsError` if a concurrent writer committed it first."""
        log.publish_text(_manifest_file_name(self.version), json.dumps(asdict(self)))

    def last_batch(self, source: str) -> int | None:
        return self.batches[source][0] if source in self.batches else None

    def write_of(self, batch: Batch) -> WriteResult | None:
        """Return the source's latest write if it has committed this batch or a later one, otherwise None."""
        last = self.last_batch(batch.source)
        return (
            WriteResult(*self.batches[batch.source][1:])
            if last is not None and last >= batch.number
            else None
        )


def format_version(version: int) -> str:
    """Zero-pad a version so that lexicographic order matches numeric order."""
    return f"{version:08d}"


def _manifest_file_name(version: int) -> str:
    return f"{format_version(version)}.json"
