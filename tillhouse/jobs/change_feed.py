"""Change data capture (CDC) for the sales fact table: write and read its change feed and update downstream tables.

The feed stores row images partitioned by version, starting at 1. Each consumer commits its last applied version
atomically with its output, so replaying a version is idempotent, even after a restart.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.values import literal, indicator
from tillhouse.jobs.reports import monthly_totals, year_and_month
from tillhouse.jobs.sales import (
    PRODUCT_KEY,
    TRANSACTION_KEY,
    Sales,
    to_fact_rows,
    fact_value_exprs,
)
from tillhouse.operators.changes import (
    BEFORE_UPDATE,
    as_inserts,
    capture_changes,
    to_change_images,
    is_after_image,
    net_effect,
)
from tillhouse.operators.constraints import require_no_violations
from tillhouse.operators.lookups import flag_matching
from tillhouse.operators.picking import latest_per_key
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.catalog import (
    FACT_SALES,
    FACT_SALES_CHANGES,
    MONTHLY_REPORT,
    SALES_REPLICA,
)
from tillhouse.sources.manifests import Batch, WriteResult
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_FEED_TABLE_NAME = FACT_SALES_CHANGES.name


def get_fact_as_of(
    stg_sales: DataFrame, dim_product: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the fact snapshot at the start of a day: each transaction's latest staged row, if its product is known."""
    latest_df = latest_per_key(
        _get_sales_staged_before(stg_sales, dim_product, as_of_date),
        TRANSACTION_KEY,
        ["load_date"],
    )
    return to_fact_rows(latest_df.where("is_known"))


def record_changes(
    warehouse: Warehouse, before_df: DataFrame, after_df: DataFrame, version: int
) -> WriteResult:
    """Record the diff between two fact snapshots as one version. Changes that cancel out are not captured."""
    changes_df = capture_changes(
        *[df.select(*FACT_SALES.data_columns) for df in (before_df, after_df)],
        TRANSACTION_KEY,
    )
    return _record(warehouse, changes_df.withColumn("version", F.lit(version)), version)


def capture_fact_writes(warehouse: Warehouse) -> WriteResult:
    """Append all uncaptured fact table writes to the feed, using the fact table's version numbers.

    Loads call this after writing. If a load stops in between, the next call catches up without losing or duplicating
    changes. A row replaced under the same `sales_key` is an update; other rows are deletes or inserts.
    """
    fact_table = warehouse.table(FACT_SALES)
    feed_table = warehouse.table(FACT_SALES_CHANGES)
    latest_version = fact_table.manifest().version
    empty_df = fact_table.read([])
    change_dfs = [feed_table.read([])]
    for version in range(_get_last_version(feed_table) + 1, latest_version + 1):
        removed_df, added_df = fact_table.changes_of(version)
        added_df = (empty_df if added_df is None else added_df).drop("sale_month")
        if removed_df is None:
            changes_df = as_inserts(added_df.drop("sales_key"), TRANSACTION_KEY)
        else:
            changes_df = capture_changes(
                removed_df.drop("sale_month"), added_df, ["sales_key", *TRANSACTION_KEY]
            ).drop("sales_key")
        change_dfs.append(changes_df.withColumn("version", F.lit(version)))
    return _record(warehouse, union_by_name(change_dfs), latest_version)


def record_period_changes(
    warehouse: Warehouse,
    stg_sales: DataFrame,
    dim_product: DataFrame,
    start: date,
    end: date,
) -> WriteResult:
    """Record the diff between the fact snapshots at `start` and `end` as version 1, in one scan and one shuffle."""
    staged_df = _get_sales_staged_before(stg_sales, dim_product, end)
    row_struct = F.struct(
        "load_date",
        *[
            name
            for name in staged_df.columns
            if name not in ("load_date", *TRANSACTION_KEY)
        ],
    )
    row_before_start = F.when(
        F.col("load_date") < literal(start_of_day(start)), row_struct
    )
    pairs_df = staged_df.groupBy(*TRANSACTION_KEY).agg(
        F.max(row_before_start).alias("old"), F.max(row_struct).alias("new")
    )
    fact_values = F.when(F.col("is_known"), F.struct(*fact_value_exprs()))
    for image_col in ("old", "new"):
        pairs_df = (
            pairs_df.select("*", f"{image_col}.*")
            .withColumn(image_col, fact_values)
            .select(*TRANSACTION_KEY, "old", "new")
        )
    return _record(
        warehouse, to_change_images(pairs_df).withColumn("version", F.lit(1)), 1
    )


def backfill_change_feed(
    warehouse: Warehouse,
    stg_sales: DataFrame,
    dim_product: DataFrame,
    snapshot_dates: Sequence[date],
    since: date | None = None,
) -> WriteResult:
    """Backfill the feed from staging. Version n ends at the nth of `snapshot_dates`, which must be ascending.

    Version 1 starts from the fact snapshot at `since`, or from an empty table. Regardless of the number of versions, no
    snapshots are built or joined: each transaction's latest row per version is compared with the previous one.
    """
    start_dates = [since or date.min, *snapshot_dates[:-1]]
    version = sum(
        (
            indicator(F.col("load_date") >= literal(start_of_day(start)))
            for start in start_dates
        ),
        F.lit(0),
    )
    staged_df = _get_sales_staged_before(
        stg_sales, dim_product, snapshot_dates[-1]
    ).withColumn("version", version)
    fact_values = F.when(F.col("is_known"), F.struct(*fact_value_exprs()))
    pairs_df = (
        latest_per_key(staged_df, [*TRANSACTION_KEY, "version"], ["load_date"])
        .select(*TRANSACTION_KEY, "version", fact_values.alias("new"))
        .withColumn(
            "old",
            F.lag("new").over(Window.partitionBy(*TRANSACTION_KEY).orderBy("version")),
        )
    )
    return _record(warehouse, to_change_images(pairs_df), len(snapshot_dates))


def read_changes(
    warehouse: Warehouse,
    start_version: int | None = None,
    end_version: int | None = None,
) -> DataFrame:
    """Read the changes in an inclusive version range, pruning other partitions. A bound of None is open-ended."""
    feed_table = warehouse.table(FACT_SALES_CHANGES)
    return feed_table.read(
        [
            v
            for v in feed_table.partitions()
            if (start_version is None or v >= start_version)
            and (end_version is None or v <= end_version)
        ]
    )


def update_replica(warehouse: Warehouse, version: int) -> WriteResult:
    """Apply changes through `version` to the fact replica. Requires a feed with one row per transaction."""
    replica_table = warehouse.table(SALES_REPLICA)
    batch = Batch(_FEED_TABLE_NAME, version)
    if existing_write := replica_table.write_of(batch):
        return existing_write
    changes_df, versions = _get_pending_changes(warehouse, replica_table, version)
    operations_df = changes_df.where(F.col("operation") != BEFORE_UPDATE).drop(
        "changed_columns"
    )
    latest_df = (
        latest_per_key(operations_df, TRANSACTION_KEY, ["version"])
        if len(versions) > 1
        else operations_df
    )
    upserts_df = latest_df.where(is_after_image()).select(
        *FACT_SALES.data_columns, F.col("version").alias("last_version")
    )
    return replica_table.correct(
        changes_df.where(~is_after_image()).select(*FACT_SALES.data_columns),
        upserts_df,
        batch,
    )


def rebuild_replica(warehouse: Warehouse) -> WriteResult:
    """Rebuild the replica from the full feed. Supports duplicate and null transaction IDs."""
    changes_df = read_changes(warehouse)
    version = _get_last_version(warehouse.table(FACT_SALES_CHANGES))
    added_df, removed_df = (
        changes_df.where(condition).select(*FACT_SALES.data_columns)
        for condition in (is_after_image(), ~is_after_image())
    )
    replica_df = added_df.exceptAll(removed_df).withColumn(
        "last_version", F.lit(version)
    )
    return warehouse.table(SALES_REPLICA).replace(
        replica_df, Batch(_FEED_TABLE_NAME, version)
    )


def verify_replica(warehouse: Warehouse) -> None:
    """Raise `ConstraintViolation` unless the replica matches the fact table, including duplicate row counts."""
    columns = FACT_SALES.data_columns
    fact_df, replica_df = (
        warehouse.read(spec).select(*columns) for spec in (FACT_SALES, SALES_REPLICA)
    )
    combined_df = fact_df.withColumn("missing", F.lit(1)).union(
        replica_df.withColumn("missing", F.lit(-1))
    )
    diff_df = (
        combined_df.groupBy(*columns)
        .agg(F.sum("missing").alias("missing"))
        .where("missing <> 0")
    )
    require_no_violations(diff_df, "the replica must equal the fact")


def get_unapplied_changes(
    warehouse: Warehouse, consumer_spec: TableSpec
) -> tuple[DataFrame | None, Batch]:
    """Return the changes a consumer needs to catch up with the fact table, and the batch for its next write.

    The changes are None if the consumer has no recorded feed version; it needs a full load from the fact table.
    """
    consumer_table = warehouse.table(consumer_spec)
    latest_version = warehouse.table(FACT_SALES).manifest().version
    is_initialized = consumer_table.manifest().last_batch(_FEED_TABLE_NAME) is not None
    return (
        _get_pending_changes(warehouse, consumer_table, latest_version)[0]
        if is_initialized
        else None
    ), Batch(_FEED_TABLE_NAME, latest_version)


def initialize_monthly_report(
    warehouse: Warehouse, fact_sales: DataFrame, version: int
) -> WriteResult:
    """Write the monthly report from a fact snapshot that already includes changes through `version`."""
    report_df = (
        monthly_totals(Sales(fact_sales))
        .drop("sales_rows")
        .fillna(0, ["revenue", "total_units_sold"])
    )
    return warehouse.table(MONTHLY_REPORT).replace(
        report_df, Batch(_FEED_TABLE_NAME, version)
    )


def update_monthly_report(warehouse: Warehouse, version: int) -> WriteResult:
    """Apply changes through `version` to the monthly report and record each month's revenue and unit deltas."""
    report_table = warehouse.table(MONTHLY_REPORT)
    batch = Batch(_FEED_TABLE_NAME, version)
    changes_df, _ = _get_pending_changes(warehouse, report_table, version)
    deltas_df = changes_df.select(
        *year_and_month(),
        net_effect("total_amount").alias("amount"),
        net_effect("quantity").alias("units"),
    )
    restated_df = (
        deltas_df.unionByName(report_table.read(), allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            (sum_or_zero("revenue") + sum_or_zero("amount")).alias("revenue"),
            (sum_or_zero("total_units_sold") + sum_or_zero("units")).alias(
                "total_units_sold"
            ),
            sum_or_zero("amount").alias("revenue_change"),
            sum_or_zero("units").alias("units_change"),
        )
    )
    return report_table.replace(restated_df, batch)


def _get_sales_staged_before(
    stg_sales: DataFrame, dim_product: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return sales staged before `cutoff_date`.

    Rows with unknown products are flagged rather than dropped, because such a correction deletes the original sale.
    """
    staged_df = stg_sales.where(
        F.col("transaction_id").isNotNull()
        & (F.col("load_date") < literal(start_of_day(cutoff_date)))
    )
    return flag_matching(staged_df, dim_product, PRODUCT_KEY, "is_known")


def _record(
    warehouse: Warehouse, changes_df: DataFrame, last_version: int
) -> WriteResult:
    """Append changes for versions that are not yet in the feed."""
    feed_table = warehouse.table(FACT_SALES_CHANGES)
    return feed_table.append(
        changes_df.where(F.col("version") > _get_last_version(feed_table)),
        Batch(_FEED_TABLE_NAME, last_version),
    )


def _get_last_version(table: Table) -> int:
    """Return the last feed version committed to the feed or a consumer table, or 0 if there is none."""
    return table.manifest().last_batch(_FEED_TABLE_NAME) or 0


def _get_pending_changes(
    warehouse: Warehouse, consumer_table: Table, version: int
) -> tuple[DataFrame, range]:
    """Return a consumer's unapplied changes through `version` and the version range they cover."""
    feed_table = warehouse.table(FACT_SALES_CHANGES)
    if version > _get_last_version(feed_table):
        raise ValueError(f"the change feed has not reached version {version}")
    versions = range(_get_last_version(consumer_table) + 1, version + 1)
    return feed_table.read(versions), versions
