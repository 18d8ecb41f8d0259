"""Change data capture (CDC): the differences between two snapshots of a keyed table, as row images."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The operation codes of a change feed.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change images between two snapshots. Non-null keys must be unique within each snapshot."""
    value_columns = [name for name in after.columns if name not in keys]
    old = before.select(*keys, F.struct(*value_columns).alias("old"))
    new = after.select(*keys, F.struct(*value_columns).alias("new"))
    return to_change_images(old.join(new, list(keys), "full"))


def to_change_images(pairs: DataFrame) -> DataFrame:
    """Convert rows with `old` and `new` structs into change images. A null struct means the row is absent.

    A delete emits the old values, an insert the new ones, an update both, and an unchanged row nothing. Comparisons are
    null-safe. `changed_columns` lists the value columns that differ, or all of them for an insert or a delete.
    """
    old, new = F.col("old"), F.col("new")
    is_update = old.isNotNull() & new.isNotNull()
    changed_columns = [
        F.when(~(is_update & old[name].eqNullSafe(new[name])), name)
        for name in pairs.schema["new"].dataType.names
    ]
    operations = (
        F.when(is_update, F.lit([BEFORE_UPDATE, AFTER_UPDATE]))
        .when(new.isNull(), F.lit([DELETE]))
        .otherwise(F.lit([INSERT]))
    )
    return (
        pairs.where(~old.eqNullSafe(new))
        .select(
            "*",
            F.explode(operations).alias("operation"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .withColumn("_image", F.when(is_after_image(), new).otherwise(old))
        .select("*", "_image.*")
        .drop("old", "new", "_image")
    )


def as_inserts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return insert images for rows known to be new, skipping the comparison."""
    changed_columns = ",".join(name for name in df.columns if name not in keys)
    return df.withColumns(
        {"operation": F.lit(INSERT), "changed_columns": F.lit(changed_columns)}
    )


def is_after_image() -> Column:
    """Return a condition that is true for after images and false for before images."""
    return F.col("operation").isin(INSERT, AFTER_UPDATE)


def net_effect(measure: str) -> Column:
    """Return a change image's signed contribution to the table's total of `measure`."""
    return F.when(is_after_image(), 1).otherwise(-1).cast("bigint") * F.col(measure)
