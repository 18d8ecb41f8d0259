"""Ongoing warehouse operations: a second nightly run, data quality, key enforcement, replication and compaction."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import UNDATED_MONTH
from tillhouse.jobs import change_feed, dimensions, keys, sales_loads
from tillhouse.jobs.audit import FAILED, SALES_JOB, audited
from tillhouse.jobs.inventory import as_inventory_rows
from tillhouse.jobs.nightly import NightlyRun
from tillhouse.jobs.quality import run_quality_job
from tillhouse.jobs.sales import TRANSACTION_KEY, to_fact_rows
from tillhouse.jobs.upkeep import compact_tables
from tillhouse.operators.changes import INSERT
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.stacking import with_labels, union_by_name
from tillhouse.plans import metrics
from tillhouse.plans.common import sql
from tillhouse.plans.common.trials import (
    DEFAULT_AS_OF,
    TRADING_START_DATE,
    month_start,
    staged_before,
    create_sandbox,
)
from tillhouse.plans.dimensions import CLEANSED_PRODUCTS
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import (
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    ETL_AUDIT,
    FACT_INVENTORY,
    FACT_SALES,
    KEY_VIOLATION_QUARANTINES,
    STG_SALES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.manifests import Batch
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import read_file_stream, run_available_now
from tillhouse.streaming.sales import load_fact


def warehouse_second_night(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the nightly job three days before `as_of` and at `as_of`; tag each fact row with the second run's action."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    prior_as_of = as_of - timedelta(days=3)
    NightlyRun(
        Warehouse(spark, warehouse.root, lambda: prior_as_of),
        Inputs(spark, data_dir, prior_as_of),
        prior_as_of,
    ).run()
    prior_version = warehouse.table(FACT_SALES).manifest().version
    NightlyRun(warehouse, inputs, as_of).run()
    action = (
        F.when(F.every(F.col("operation") == INSERT), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    actions = (
        change_feed.read_changes(warehouse, prior_version + 1)
        .groupBy(*TRANSACTION_KEY)
        .agg(action)
    )
    fact = warehouse.read(FACT_SALES).select(*FACT_SALES.data_columns)
    return lookup_join(fact, materialize(actions), TRANSACTION_KEY).fillna(
        {"action": "unchanged"}
    )


# Select the rows of `winners` (deduplicated per transaction) that would change the existing fact rows in `stored`.
_CHANGED_SQL = """changed AS (
    FROM winners EXCEPT (FROM stored QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1)
)"""
WAREHOUSE_SECOND_NIGHT_SQL = f"""
WITH known AS (
    SELECT * REPLACE (abs(quantity) AS quantity, abs(price) AS price),
           (load_date <= {sql.CLOCK} - INTERVAL 3 DAY AND ({sql.IS_KNOWN_PRODUCT} OR product_id IN (
               SELECT product_id FROM stg_products WHERE load_date <= {sql.CLOCK} - INTERVAL 3 DAY
           ))) IS TRUE AS on_first_night
    FROM stg_sales WHERE {sql.IS_KNOWN_PRODUCT} OR product_id IN (SELECT product_id FROM stg_products)
),
stored AS (SELECT {sql.FACT_COLUMNS} FROM known WHERE on_first_night),
winners AS (
    SELECT {sql.FACT_COLUMNS} FROM (
        FROM known WHERE NOT on_first_night AND transaction_id IS NOT NULL
        {sql.keep_greatest("transaction_id", *sql.SALE_ORDER)}
    )
),
{_CHANGED_SQL}
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changed USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (transaction_id)
"""


def sales_fact_replication(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run full, streaming, incremental and upsert loads on the sales fact; return its change feed labeled by writer.

    The full load stops before writing to the change feed. Finally, a replica is rebuilt from the feed alone and
    verified against the fact table.
    """
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    before_full_cutoff, before_stream_cutoff, before_incremental_cutoff = (
        staged_before(month_start(as_of, offset)) for offset in (-2, -1, 0)
    )
    staged = inputs.stg_sales.dropna(subset=TRANSACTION_KEY)
    products = inputs.dim_product
    # Use a glob pattern so that the stream's path can refer to a single file.
    sales_stream = read_file_stream(
        spark, f"{data_dir}/{{{STG_SALES.name}.parquet}}", STG_SALES
    ).dropna(subset=TRANSACTION_KEY)
    writers = {
        "full": lambda: warehouse.table(FACT_SALES).append(
            sales_loads.loadable_sales(staged.where(before_full_cutoff), products)
        ),
        "stream": lambda: run_available_now(
            load_fact(
                warehouse.reopened(),
                sales_stream.where(~before_full_cutoff & before_stream_cutoff),
                products,
            )
        ),
        "incremental": lambda: sales_loads.load_new_sales(
            warehouse,
            staged.where(~before_stream_cutoff & before_incremental_cutoff),
            products,
        ),
        "upsert": lambda: sales_loads.upsert_sales(
            warehouse, staged.where(~before_incremental_cutoff), products
        ),
    }
    writer_cases = []
    for name, write in writers.items():
        write()
        writer_cases.append(
            F.when(
                F.col("version") <= warehouse.table(FACT_SALES).manifest().version, name
            )
        )
    change_feed.rebuild_replica(warehouse)
    change_feed.verify_replica(warehouse)
    writer = F.coalesce(*writer_cases).alias("writer")
    return change_feed.read_changes(warehouse).select(
        writer, "operation", *FACT_SALES.data_columns
    )


SALES_FACT_REPLICATION_SQL = f"""
WITH given AS (
    SELECT *, CASE WHEN load_date < DATE '2025-04-01' THEN 'full' WHEN load_date < DATE '2025-05-01' THEN 'stream'
                   WHEN load_date < DATE '2025-06-01' THEN 'incremental' ELSE 'upsert' END AS writer
    FROM stg_sales WHERE {sql.IS_KNOWN_PRODUCT} AND transaction_id IS NOT NULL AND load_date IS NOT NULL
),
appended AS (
    SELECT writer, 2 AS operation, {sql.FACT_COLUMNS} FROM (
        FROM given WHERE writer <> 'upsert' QUALIFY writer <> 'incremental'
            OR row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.ascending(*sql.SALE_ORDER)}) = 1
    )
),
stored AS (SELECT * EXCLUDE (writer, operation) FROM appended),
winners AS (
    SELECT {sql.FACT_COLUMNS}
    FROM (FROM given WHERE writer = 'upsert' {sql.keep_greatest("transaction_id", *sql.SALE_ORDER)})
),
{_CHANGED_SQL},
singles AS (SELECT transaction_id FROM stored GROUP BY ALL HAVING count(*) = 1)
FROM appended
UNION ALL SELECT 'upsert', if(transaction_id IN (FROM singles), 3, 1), *
    FROM stored SEMI JOIN changed USING (transaction_id)
UNION ALL SELECT 'upsert', if(transaction_id IN (FROM singles), 4, 2), * FROM changed
"""


def warehouse_quality_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the product dimension, append all twelve quality metrics to the history, and return the dashboard."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    dimensions.refresh_products(
        warehouse, inputs.dim_product, inputs.stg_products, as_of.date()
    )
    dashboard = run_quality_job(warehouse, inputs, as_of, TRADING_START_DATE)
    return dashboard.drop("table_name", "column_name", "check_description")


WAREHOUSE_QUALITY_RUN_SQL = f"""
WITH refreshed AS ({CLEANSED_PRODUCTS.merge()}),
measured AS (
    WITH dim_product AS (FROM refreshed)
    {metrics.METRICS_SALES_SCORECARD_SQL} UNION ALL {metrics.METRIC_PRICE_CONSISTENCY_SQL}
    UNION ALL {metrics.METRICS_PRODUCT_SCORECARD_SQL} UNION ALL {metrics.METRICS_CUSTOMER_SCORECARD_SQL}
    UNION ALL {metrics.METRIC_ON_TIME_LOADS_SQL}
),
history AS (
    SELECT *, {sql.STATUS} AS status FROM dq_metrics
    UNION ALL BY NAME
    SELECT *, {sql.CLOCK} AS metric_date,
           CASE WHEN metric_name LIKE '%Product %' THEN 'ProductCatalog'
                WHEN metric_name LIKE '%Loads' THEN 'ETL_System'
                WHEN metric_name LIKE '%Customer%' THEN 'CRM_System' ELSE 'POS_System' END AS source_system
    FROM measured
)
SELECT row_number() OVER (
           ORDER BY {sql.normalize_text("metric_category")}, status <> 'Failed', metric_date DESC,
                    metric_id NULLS LAST, metric_name
       ) AS sort_position,
       metric_date, metric_category, metric_name, metric_value, threshold_value, status, source_system, records_tested,
       invalid_records, {sql.rounded_divide("invalid_records::HUGEINT * 100", "records_tested", 5, 2)} AS error_percentage
FROM history WHERE metric_date >= {sql.CLOCK} - INTERVAL 7 DAY
"""


def warehouse_key_enforcement(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append raw staging rows to both dimensions and both facts, enforcing their keys, and report every attempt."""
    inputs, warehouse = create_sandbox(spark, data_dir, as_of)
    dimension_specs = (DIM_SUPPLIER, DIM_PRODUCT, DIM_STORE)
    run_concurrently(
        spark,
        *[
            partial(warehouse.publish, spec, inputs.read(spec))
            for spec in dimension_specs
        ],
    )
    phases = (
        {
            DIM_SUPPLIER: inputs.stg_suppliers.drop("load_date"),
            DIM_PRODUCT: inputs.stg_products.drop("load_date"),
        },
        {
            FACT_SALES: to_fact_rows(inputs.stg_sales),
            FACT_INVENTORY: as_inventory_rows(inputs.stg_inventory),
        },
    )
    reports = []
    for phase in phases:
        reports += run_concurrently(
            spark,
            *[
                partial(_append_with_key_enforcement, warehouse, spec, rows)
                for spec, rows in phase.items()
            ],
        )
    return union_by_name(reports)


def _append_with_key_enforcement(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Append rows that satisfy the key constraints; report each attempt from the audit log, quarantine and table."""
    initial_count = warehouse.read(spec).count()
    appended_count = keys.append_or_quarantine(warehouse, spec, rows).rows
    quarantined_count = warehouse.read(KEY_VIOLATION_QUARANTINES[spec.name]).count()
    is_failed = F.col("status") == FAILED
    violation_count = F.when(is_failed, quarantined_count).otherwise(0).cast("bigint")
    attempts = warehouse.read(ETL_AUDIT).where(
        F.col("job_name") == keys.get_append_job_name(spec)
    )
    report = attempts.select(
        F.row_number()
        .over(Window.partitionBy("job_name").orderBy("audit_id"))
        .alias("attempt"),
        "status",
        (violation_count + appended_count).alias("rows_offered"),
        violation_count.alias("violating_rows"),
        F.when(is_failed, initial_count)
        .otherwise(warehouse.read(spec).count())
        .cast("bigint")
        .alias("rows_stored"),
    )
    return with_labels(report, table_name=spec.name)


def _key_violations_sql(dimension: str, staging: str, key: str) -> str:
    return f"""
    SELECT '{dimension}', count(*), count(*) FILTER (breaks), (SELECT count(*) FROM {dimension}) FROM (
        SELECT {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1
               OR {key} IN (SELECT {key} FROM {dimension} WHERE is_current) AS breaks FROM {staging}
    )"""


WAREHOUSE_KEY_ENFORCEMENT_SQL = f"""
WITH products AS (
    SELECT product_id FROM dim_product
    UNION SELECT product_id FROM stg_products GROUP BY ALL HAVING count(product_id) = 1
),
offers (table_name, offered, violating, before) AS (
    {_key_violations_sql("dim_supplier", "stg_suppliers", "supplier_id")}
    UNION ALL {_key_violations_sql("dim_product", "stg_products", "product_id")}
    UNION ALL SELECT 'fact_sales', count(*), count(if(product_id NOT IN (FROM products), product_id, NULL)), 0
        FROM stg_sales
    UNION ALL SELECT 'fact_inventory', count(*),
        count(if(product_id IN (FROM products) AND store_id IN (SELECT store_id FROM dim_store), NULL, 1)), 0
        FROM stg_inventory
)
SELECT table_name, 1 AS attempt, 'Failed' AS status, offered AS rows_offered, violating AS violating_rows,
       before AS rows_stored
FROM offers WHERE violating > 0
UNION ALL
SELECT table_name, if(violating > 0, 2, 1), 'Success', offered - violating, 0, before + offered - violating FROM offers
"""


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact in one batch per load month, compact it, and report row and file counts per sale month.

    The first batch is replayed after compaction and adds no rows, because batch appends are idempotent.
    """
    inputs, warehouse = create_sandbox(spark, data_dir)
    load_month = F.trunc(F.col("load_date").cast("date"), "month")
    months = [
        month for (month,) in inputs.stg_sales.select(load_month).distinct().collect()
    ]
    batches = list(enumerate(sorted(months, key=lambda month: month or date.max)))

    def load_batch(batch_id: int, month: date | None) -> None:
        in_batch = (
            ~staged_before(month) & staged_before(month_start(month, 1))
            if month
            else F.isnull("load_date")
        )
        with audited(warehouse, SALES_JOB, Batch("months", batch_id)) as run:
            sales = sales_loads.loadable_sales(
                inputs.stg_sales.where(in_batch), inputs.dim_product
            )
            run.rows_affected = (
                warehouse.table(FACT_SALES)
                .append(sales, Batch("months", batch_id))
                .rows
            )

    for batch in batches:
        load_batch(*batch)
    file_count = F.count_distinct("file")
    stats_before = (
        _read_sales_with_file_path(warehouse)
        .groupBy("sale_month")
        .agg(file_count.alias("files_before"))
    )
    compact_tables(warehouse, [FACT_SALES, ETL_AUDIT])
    for batch in batches[:1]:
        load_batch(*batch)
    aggregates = [
        F.count("*").alias("sales_rows"),
        F.count_distinct("sales_key").alias("distinct_keys"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
    ]
    stats_after = (
        _read_sales_with_file_path(warehouse)
        .groupBy("sale_month")
        .agg(*aggregates, file_count.alias("files_after"))
    )
    report = stats_after.join(stats_before, "sale_month").withColumn(
        "sale_month", F.nullif("sale_month", F.lit(UNDATED_MONTH))
    )
    return report.select(*stats_after.columns[:-1], "files_before", "files_after")


def _read_sales_with_file_path(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FACT_SALES).withColumn("file", F.input_file_name())
