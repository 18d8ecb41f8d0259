"""Command-line interface. Run `python -m tillhouse --help` to list the commands."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillhouse.jobs.dimensions import correct_products, repair_products
from tillhouse.jobs.nightly import NightlyRun
from tillhouse.jobs.quality import run_quality_job
from tillhouse.jobs.sales_loads import upsert_sales
from tillhouse.jobs.upkeep import compact_tables
from tillhouse.plans import all_plans
from tillhouse.plans.common.trials import TRADING_START_DATE
from tillhouse.session import build_session
from tillhouse.sources import catalog
from tillhouse.sources.deliveries import ingest_files
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.manifests import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import sales, stock, suppliers
from tillhouse.streaming.batches import read_file_stream, run_available_now
from tillhouse.views import create_views

STAGING_SPECS = {spec.name: spec for spec in catalog.STAGING_TABLES}
# Maps each stream name to its job, source staging table and required dimension, if any.
STREAMING_JOBS = {
    "sales_fact": (sales.load_fact, catalog.STG_SALES, catalog.DIM_PRODUCT),
    "distinct_sales": (sales.drop_resends, catalog.STG_SALES),
    "daily_totals": (sales.keep_daily_totals, catalog.STG_SALES, catalog.DIM_PRODUCT),
    "quality_monitor": (sales.monitor_quality, catalog.STG_SALES, catalog.DIM_PRODUCT),
    "stock_levels": (
        stock.keep_stock_levels,
        catalog.STG_INVENTORY,
        catalog.DIM_PRODUCT,
    ),
    "supplier_history": (
        suppliers.keep_supplier_history,
        catalog.STG_SUPPLIERS,
        catalog.DIM_SUPPLIER,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(options)


def _ingest(options: Namespace) -> None:
    """Ingest a batch of CSV files into a staging table."""
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    spec = STAGING_SPECS[options.table]
    batch = Batch(options.table, options.delivery)
    if warehouse.table(spec).write_of(batch.in_any_order()):
        print(f"Nothing landed: {spec.name} already has delivery {batch.number}")
        return
    result = ingest_files(warehouse, options.files, spec, batch)
    print(f"{result.landed} records landed, {result.set_aside} set aside")


def _run_nightly(options: Namespace) -> None:
    """Start or resume a day's nightly run."""
    NightlyRun(*_opened(options), options.as_of or datetime.now()).run()


def _upsert_sales(options: Namespace) -> None:
    """Upsert sales from a directory of Parquet files into the fact table and update its change feed."""
    warehouse, inputs = _opened(options)
    sales_df = warehouse.spark.read.schema(catalog.STG_SALES.ddl).parquet(options.files)
    upsert_sales(warehouse, sales_df, _read_dim_product(warehouse, inputs)).groupBy(
        "action"
    ).count().show()


def _correct_products(options: Namespace) -> None:
    """Apply staged product corrections to the dimension's SCD2 history."""
    warehouse, inputs = _opened(options)
    correct_products(
        warehouse, _read_dim_product(warehouse, inputs), inputs.stg_product_corrections
    )


def _repair_products(options: Namespace) -> None:
    """Repair gaps and overlaps in each product's SCD2 history."""
    warehouse, inputs = _opened(options)
    repair_products(
        warehouse, _read_dim_product(warehouse, inputs), options.trading_since
    )


def _run_quality(options: Namespace) -> None:
    """Compute and store all data quality metrics, then show the dashboard."""
    as_of = options.as_of or datetime.now()
    _write_or_show(
        run_quality_job(*_opened(options), as_of, options.trading_since), options.output
    )


def _compact(options: Namespace) -> None:
    """Compact the small files left in warehouse tables by loads and corrections."""
    row_counts = compact_tables(
        Warehouse(build_session(options.master), options.warehouse), min_pieces=2
    )
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} rows rewritten")


def _run_stream(options: Namespace) -> None:
    """Run a streaming job that updates a table from a directory of incoming Parquet files."""
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.warehouse)
    inputs = Inputs(spark, options.data)
    job, source_spec, *dimension_specs = STREAMING_JOBS[options.stream]
    dimensions = [
        warehouse.read_or(spec, inputs.read(spec)) for spec in dimension_specs
    ]
    writer = job(
        warehouse, read_file_stream(spark, options.files, source_spec), *dimensions
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_sql(options: Namespace) -> None:
    """Query the input and warehouse tables with Spark SQL."""
    spark = build_session(options.master)
    create_views(Inputs(spark, options.data), Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options.output)


def _list_plans(options: Namespace) -> None:
    """List the plans."""
    for name, plan in all_plans().items():
        print(f"{name:32}{plan.summary}")


def _run_plan(options: Namespace) -> None:
    """Run one plan without accessing a warehouse."""
    plan_fn = all_plans()[options.plan].run
    use_as_of = options.as_of and "as_of" in inspect.signature(plan_fn).parameters
    plan_kwargs = {"as_of": options.as_of} if use_as_of else {}
    _write_or_show(
        plan_fn(build_session(options.master), options.data, **plan_kwargs),
        options.output,
    )


def _opened(options: Namespace) -> tuple[Warehouse, Inputs]:
    spark = build_session(options.master)
    return Warehouse(spark, options.warehouse), Inputs(spark, options.data)


def _read_dim_product(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    return warehouse.read_or(catalog.DIM_PRODUCT, inputs.dim_product)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "table": {"choices": STAGING_SPECS},
        "stream": {"choices": STREAMING_JOBS},
        "statement": {"help": "a SELECT statement"},
        "plan": {
            "choices": all_plans(),
            "metavar": "plan",
            "help": "one of those that the list command shows",
        },
        "--data": {"required": True, "help": "the folder with the input tables"},
        "--warehouse": {"required": True, "help": "the folder with the stored tables"},
        "--files": {"required": True, "help": "the folder with the delivered files"},
        "--delivery": {
            "required": True,
            "type": int,
            "help": "the delivery's own number",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the business time, such as 2025-06-30T23:00",
        },
        "--trading-since": {
            "type": date.fromisoformat,
            "default": TRADING_START_DATE,
            "help": "the first day of trading",
        },
        "--every": {
            "help": "keep running and look for files this often, such as '5 minutes'"
        },
        "--output": {
            "help": "a new folder for the whole result; without it, the first rows are shown"
        },
        "--master": {"help": "the Spark master, if spark-submit doesn't set one"},
    }
    commands = {
        "ingest": (_ingest, "table --files --delivery --warehouse --master"),
        "nightly": (_run_nightly, "--data --warehouse --as-of --master"),
        "upsert": (_upsert_sales, "--files --data --warehouse --master"),
        "correct-products": (_correct_products, "--data --warehouse --master"),
        "repair-products": (
            _repair_products,
            "--data --warehouse --trading-since --master",
        ),
        "quality": (
            _run_quality,
            "--data --warehouse --as-of --trading-since --output --master",
        ),
        "compact": (_compact, "--warehouse --master"),
        "stream": (_run_stream, "stream --files --data --warehouse --every --master"),
        "sql": (_run_sql, "statement --data --warehouse --output --master"),
        "list": (_list_plans, ""),
        "run": (_run_plan, "plan --data --as-of --output --master"),
    }
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales and stock warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
