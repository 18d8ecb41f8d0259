"""Ingest delivered CSV files into staging tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.stacking import with_labels
from tillhouse.scratch import materialize
from tillhouse.sources.catalog import QUARANTINED_RECORDS
from tillhouse.sources.manifests import Batch
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse

# Comma-separated with a header line. Quotes are doubled inside quoted text, and an empty field is null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Allow line breaks in quoted text, at the cost of one task per file. Override nullValue because Spark's default
# would also read a quoted empty string as null.
_MULTILINE_TEXT_OPTIONS = {"multiLine": "true", "nullValue": "\0"}


class IngestResult(NamedTuple):
    landed: int
    set_aside: int


def read_csv_delivery(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read CSV files with a table's declared schema, adding `file_path` and, for corrupt records, `raw_text`.

    The read fails if a file's header doesn't match the table's column names and order.
    """
    has_string_columns = any(field.type == "string" for field in spec.fields)
    return (
        spark.read.schema(f"{spec.ddl}, raw_text string")
        .options(
            **CSV_OPTIONS, **(_MULTILINE_TEXT_OPTIONS if has_string_columns else {})
        )
        .options(
            enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="raw_text"
        )
        .csv(folder)
        .select("*", "_metadata.file_path")
    )


def ingest_files(
    warehouse: Warehouse, folder: str, spec: TableSpec, batch: Batch | None = None
) -> IngestResult:
    """Append a folder of CSV files to a staging table, quarantining any record with a malformed field.

    All columns are parsed once and materialized, as Spark only detects malformed values in the columns a query uses.
    Ingestion is idempotent per `batch` number, regardless of arrival order, and a replay returns the original counts.
    """
    batch = batch and batch.in_any_order()
    raw_df = materialize(read_csv_delivery(warehouse.spark, folder, spec))
    valid_df = raw_df.where(F.col("raw_text").isNull()).select(*spec.columns)
    corrupt_df = with_labels(
        raw_df.select("file_path", "raw_text").where("raw_text IS NOT NULL"),
        table_name=spec.name,
    )
    # Write the quarantine first, so that a commit to staging means the delivery is fully ingested.
    quarantine_result = warehouse.set_aside(
        QUARANTINED_RECORDS, corrupt_df, "unreadable", batch
    )
    return IngestResult(
        warehouse.table(spec).append(valid_df, batch).rows, quarantine_result.rows
    )
