"""A load that enforces foreign keys by deferring orphan rows until their parents arrive.

Files arrive in any order, so a sale of an unknown listing usually means a late-arriving parent
rather than bad data. Such a row is therefore not rejected and does not count toward the reject
limit. It is staged in `<table>_waiting` and rechecked on every later run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import broadcast_if_small, union_all
from loadwright.operators.loader import Load, validate_new
from loadwright.operators.validation import Layouts
from loadwright.operators.versions import concat_matching_names
from loadwright.plans import trial
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import FileLayout, ForeignKey, TableSpec, required
from loadwright.storage.scratch import materialize, materialize_counted
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import FOREIGN_KEYS, LAYOUTS, TABLES

_LINEAGE_COLUMNS = ("file_id", "line_number")


def pending_table_spec(table: TableSpec) -> TableSpec:
    """Return the spec for rows deferred from `table`, with lineage and unresolved foreign keys."""
    metadata_columns = required(
        file_id="BIGINT", line_number="BIGINT", missing_keys="STRING"
    )
    return TableSpec(f"{table.name}_waiting", table.columns + metadata_columns)


def load_with_parents(
    warehouse: Warehouse,
    landed: DataFrame,
    layouts: Layouts = LAYOUTS,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> Load:
    """Load unattempted files and pending rows, deferring any row whose parents are missing.

    A parent may arrive in the same run, but deferring it also defers its children. The load history
    includes a file's pending rows in its `loaded_rows`. All tables are updated in a single commit.
    """
    load = validate_new(warehouse, landed, layouts)
    accepted_by_table = load.tables()
    pending_by_table = {}

    def get_parent_ids(parent: TableSpec) -> DataFrame:
        sources = [
            warehouse.read(parent),
            *([accepted_by_table[parent]] if parent in accepted_by_table else []),
        ]
        return union_all(
            rows.select(F.col(parent.id_column).alias("id")) for rows in sources
        )

    for layout in _sort_child_layouts(layouts, foreign_keys):
        table = layout.table
        pending_rows = warehouse.read(pending_table_spec(table)).drop("missing_keys")
        parent_ids = {
            key.column: get_parent_ids(key.parent)
            for key in foreign_keys
            if key.table == table
        }
        rows = _with_missing_keys(
            load.rows(layout, *_LINEAGE_COLUMNS).unionByName(pending_rows), parent_ids
        )
        accepted_by_table[table] = rows.filter("missing_keys = ''")
        pending_by_table[pending_table_spec(table)] = rows.filter("missing_keys != ''")
    load.commit(warehouse, append=accepted_by_table, replace=pending_by_table)
    return load


def read_pending_rows(
    warehouse: Warehouse, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return the table name, id, lineage and `missing_keys` of every pending row."""
    return union_all(
        warehouse.read(pending_table_spec(table)).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("id"),
            *_LINEAGE_COLUMNS,
            "missing_keys",
        )
        for table in dict.fromkeys(key.table for key in foreign_keys)
    )


def load_holding_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all files to the seven tables, deferring orphan rows.

    Returns the rows that are still pending.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, *TABLES)
    load_with_parents(warehouse, read_table(spark, data_dir, LANDED_FILES))
    return read_pending_rows(warehouse)


def _sort_child_layouts(
    layouts: Layouts, foreign_keys: Sequence[ForeignKey]
) -> list[FileLayout]:
    """Return the layouts whose tables have foreign keys, in topological order (parents first)."""
    parents_by_table: dict[TableSpec, list[TableSpec]] = {}
    for key in foreign_keys:
        parents_by_table.setdefault(key.table, []).append(key.parent)
    load_order = list(TopologicalSorter(parents_by_table).static_order())
    child_layouts = [layout for layout in layouts if layout.table in parents_by_table]
    return sorted(child_layouts, key=lambda layout: load_order.index(layout.table))


def _with_missing_keys(
    rows: DataFrame, parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `missing_keys`, listing the foreign key columns that have no matching parent id.

    Only distinct key values are joined to the parents. The unmatched values are usually few enough
    to broadcast, which avoids shuffling the rows.
    """
    rows = materialize(rows)
    unmatched_keys, unmatched_count = materialize_counted(
        union_all(
            rows.select(F.lit(column).alias("key"), F.col(column).alias("id"))
            .distinct()
            .join(ids.distinct(), "id", "anti")
            for column, ids in parent_ids.items()
        )
    )
    flagged_rows = rows
    for column in parent_ids:
        missing_ids = unmatched_keys.filter(F.col("key") == column)
        missing_ids = missing_ids.select(
            F.col("id").alias(column), F.lit(True).alias(f"_lacks_{column}")
        )
        flagged_rows = flagged_rows.join(
            broadcast_if_small(missing_ids, unmatched_count), column, "left"
        )
    missing_keys = concat_matching_names(
        {column: F.col(f"_lacks_{column}") for column in parent_ids}
    )
    return materialize(
        flagged_rows.select(*rows.columns, missing_keys.alias("missing_keys"))
    )
