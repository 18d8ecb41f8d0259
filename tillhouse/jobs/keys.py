"""Primary and foreign key constraint enforcement for table appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import holds, literal
from tillhouse.jobs.audit import audited
from tillhouse.jobs.change_feed import capture_fact_writes
from tillhouse.operators.constraints import (
    ConstraintViolation,
    require_no_violations,
    failed_requirements,
)
from tillhouse.operators.lookups import flag_matching, semi_join
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.catalog import FACT_SALES, KEY_VIOLATION_QUARANTINES
from tillhouse.sources.manifests import WriteResult
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse


def filter_valid_foreign_keys(
    spec: TableSpec, df: DataFrame, **parent_dfs: DataFrame
) -> DataFrame:
    """Keep rows whose foreign keys all match a parent row. `parent_dfs` maps parent table names to DataFrames."""
    for foreign_key in spec.foreign_keys:
        df = semi_join(df, parent_dfs[foreign_key.parent.name], [foreign_key.column])
    return df


def flag_key_violations(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, **parent_dfs: DataFrame
) -> DataFrame:
    """Add a `reasons` column listing the key constraints each incoming row would violate (empty for valid rows).

    Parent tables are read from the warehouse unless passed by name. Existing violations in the table are ignored.
    """
    checked_df, rules = df, {}
    if spec.primary_key:
        column, key_filter = spec.primary_key
        missing_fields = [
            field for field in spec.data_fields if field.name not in df.columns
        ]
        checked_df = df.withColumns(
            {
                field.name: literal(field.default_at(warehouse.clock()))
                for field in missing_fields
            }
        )
        all_keys_df = (
            checked_df.where(key_filter)
            .select(column)
            .union(warehouse.read(spec).where(key_filter).select(column))
        )
        duplicate_keys_df = all_keys_df.groupBy(column).count().where("count > 1")
        checked_df = flag_matching(checked_df, duplicate_keys_df, [column], "_repeated")
        rules[f"null_{column}"] = F.col(column).isNotNull()
        rules[f"repeated_{column}"] = ~holds(F.expr(key_filter) & F.col("_repeated"))
    for column, parent_spec in spec.foreign_keys:
        parent_df = (
            parent_dfs[parent_spec.name]
            if parent_spec.name in parent_dfs
            else warehouse.read(parent_spec)
        )
        checked_df = flag_matching(checked_df, parent_df, [column], f"_known_{column}")
        rules[f"unknown_{column}"] = F.col(column).isNull() | F.col(f"_known_{column}")
    return checked_df.select(*df.columns, failed_requirements(rules).alias("reasons"))


def enforce_key_constraints(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, **parent_dfs: DataFrame
) -> None:
    """Raise `ConstraintViolation` if any row would violate one of the table's key constraints."""
    require_no_violations(
        flag_key_violations(warehouse, spec, df, **parent_dfs).where("reasons <> ''"),
        f"the keys of {spec.name}",
    )


def append_with_key_checks(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> WriteResult:
    """Run an audited append. On any key violation, raise `ConstraintViolation` without appending any rows."""
    with audited(warehouse, get_append_job_name(spec)) as run:
        enforce_key_constraints(warehouse, spec, df)
        write_result = warehouse.table(spec).append(df)
        if spec.name == FACT_SALES.name:
            capture_fact_writes(warehouse)
        run.rows_affected = write_result.rows
    return write_result


def append_or_quarantine(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> WriteResult:
    """Try to append all rows. On a key violation, quarantine the invalid rows and retry with the valid ones."""
    with scratch_scope():
        try:
            return append_with_key_checks(warehouse, spec, df)
        except ConstraintViolation:
            checked_df = materialize(flag_key_violations(warehouse, spec, df))
        warehouse.table(KEY_VIOLATION_QUARANTINES[spec.name]).append(
            checked_df.where("reasons <> ''")
        )
        return append_with_key_checks(
            warehouse, spec, checked_df.where("reasons = ''").drop("reasons")
        )


def get_append_job_name(spec: TableSpec) -> str:
    return f"Guarded Append - {spec.name}"
