"""Registry that maps the table ids in a warehouse's error log to table names."""

from __future__ import annotations

from collections.abc import Iterable

from loadwright.functions.sqltext import create_literal_df
from loadwright.sources.tables import TABLE_REGISTRY
from loadwright.specs import TableSpec
from loadwright.storage.warehouse import Changes, Warehouse


def commit_and_register(
    warehouse: Warehouse,
    tables: Iterable[TableSpec],
    append: Changes,
    replace: Changes | None = None,
    buckets: int | None = None,
) -> None:
    """Commit changes and register any unregistered `tables` in the same commit."""
    by_label = {f"registered_{table.name}": table for table in tables}
    unregistered = {
        label: table
        for label, table in by_label.items()
        if not warehouse.has_committed(label)
    }
    if unregistered:
        entries = [(table.table_id, table.name) for table in unregistered.values()]
        append = {
            **append,
            TABLE_REGISTRY: create_literal_df(warehouse.spark, entries, "id", "name"),
        }
    warehouse.commit(append, replace, labels=unregistered, buckets=buckets)
