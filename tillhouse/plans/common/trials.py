"""Shared plan helpers, including the default `as_of` timestamp and a temporary warehouse for writes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day
from tillhouse.functions.values import literal
from tillhouse.jobs.sales import Sales
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse

# The default business timestamp for plans, and the earliest valid sale date.
DEFAULT_AS_OF = datetime(2025, 6, 30, 23)
TRADING_START_DATE = date(2024, 1, 1)


def create_sandbox(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> tuple[Inputs, Warehouse]:
    """Return the input tables and an empty temporary warehouse with its clock fixed at `as_of`."""
    return Inputs(spark, data_dir), Warehouse.temporary(spark, as_of)


def staged_sales(inputs: Inputs) -> Sales:
    return Sales.staged(inputs.stg_sales, inputs.dim_product)


def read_without_generated_columns(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a warehouse table, excluding the columns generated on write."""
    return warehouse.read(spec).select(*spec.data_columns)


def month_start(as_of: datetime, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months from `as_of`. The offset may be negative."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def staged_before(cutoff_date: date) -> Column:
    """Return a predicate for rows staged before the start of `cutoff_date`; it is null when `load_date` is null."""
    return F.col("load_date") < literal(start_of_day(cutoff_date))
