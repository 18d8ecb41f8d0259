"""Expose warehouse tables as Spark SQL views for ad hoc queries."""

from tillhouse.jobs.customers import build_analyst_view
from tillhouse.sources.catalog import (
    DIM_CUSTOMER,
    INPUT_TABLES,
    STAGING_TABLES,
    STORED_TABLES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse


def create_views(
    inputs: Inputs, warehouse: Warehouse, *, unmasked: bool = False
) -> list[str]:
    """Register a temporary view over the current snapshot of each table and return the view names.

    Stored staging tables are unioned with their corresponding inputs; any other stored table overrides the input of
    the same name. Customer email addresses are masked unless `unmasked` is true.
    """
    tables = {spec.name: inputs.read(spec) for spec in INPUT_TABLES if inputs.has(spec)}
    for spec in filter(warehouse.has, STORED_TABLES):
        should_union = spec in STAGING_TABLES and spec.name in tables
        stored_df = warehouse.read(spec)
        tables[spec.name] = (
            tables[spec.name].unionByName(stored_df) if should_union else stored_df
        )
    for name, df in tables.items():
        view_df = (
            build_analyst_view(df, unmasked=unmasked)
            if name == DIM_CUSTOMER.name
            else df
        )
        view_df.createOrReplaceTempView(name)
    return sorted(tables)
