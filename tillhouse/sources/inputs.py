"""Read input tables from upstream systems and build DataFrames from literal rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import HadoopDirectory
from tillhouse.functions.values import literal
from tillhouse.sources import catalog
from tillhouse.sources.specs import TableSpec


def _input_table_property(spec: TableSpec) -> property:
    return property(lambda inputs: inputs.read(spec), doc=f"The {spec.name} table.")


@dataclass(frozen=True)
class Inputs:
    """A read-only folder with one Parquet file or dataset per table, named `<table>.parquet`.

    If `staged_by` is set, staging tables only include rows loaded by that cutoff, so a past nightly run can be rerun.
    """

    spark: SparkSession
    folder: str
    staged_by: datetime | None = None

    stg_sales = _input_table_property(catalog.STG_SALES)
    stg_inventory = _input_table_property(catalog.STG_INVENTORY)
    stg_products = _input_table_property(catalog.STG_PRODUCTS)
    stg_suppliers = _input_table_property(catalog.STG_SUPPLIERS)
    stg_product_corrections = _input_table_property(catalog.STG_PRODUCT_CORRECTIONS)
    dim_product = _input_table_property(catalog.DIM_PRODUCT)
    dim_supplier = _input_table_property(catalog.DIM_SUPPLIER)
    dim_customer = _input_table_property(catalog.DIM_CUSTOMER)
    dim_store = _input_table_property(catalog.DIM_STORE)
    product_catalog = _input_table_property(catalog.PRODUCT_CATALOG)
    master_codes = _input_table_property(catalog.MASTER_CODES)
    etl_audit = _input_table_property(catalog.ETL_AUDIT)
    dq_metrics = _input_table_property(catalog.RECORDED_METRICS)

    def has(self, spec: TableSpec) -> bool:
        return HadoopDirectory(self.spark, self.folder).exists(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, without schema inference."""
        df = self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )
        has_cutoff = self.staged_by and spec in catalog.STAGING_TABLES
        return (
            df.where(F.col("load_date") <= literal(self.staged_by))
            if has_cutoff
            else df
        )


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small, ordered, single-partition DataFrame. Unlike `createDataFrame`, this starts no Python worker."""
    structs = [
        F.struct(
            *[
                literal(value).alias(name)
                for name, value in zip(columns, row, strict=True)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
