"""Compaction of the small files that loads leave behind."""

from collections.abc import Iterable

from tillhouse.sources.catalog import STORED_TABLES
from tillhouse.sources.specs import TableSpec
from tillhouse.sources.warehouse import Warehouse


def compact_tables(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = STORED_TABLES,
    min_pieces: int = 1,
) -> dict[str, int]:
    """Compact each table atomically and return the number of rows rewritten for each table that needed compaction.

    Like any write job, this must not run concurrently with another writer to the same table.
    """
    writes = {spec.name: warehouse.table(spec).compact(min_pieces) for spec in specs}
    return {name: write.rows for name, write in writes.items() if write}
