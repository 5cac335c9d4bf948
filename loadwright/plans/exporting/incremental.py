"""Incremental exports of the rows added to a table since the last export.

Progress is tracked by commit rather than by row timestamp or id, so late-arriving and duplicate
rows are exported too. Each run is written to `run=<n>/through_commit=<c>`. This path serves as the
durable checkpoint and is published in the same rename as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.joins import union_all
from loadwright.operators.loader import traceable_label, validate_new
from loadwright.plans import trial
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import TableSpec
from loadwright.storage.exports import export_rows, read_export
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import scratch_folder
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import SALES, SALES_FILE


def export_appended(
    warehouse: Warehouse, table: TableSpec, export_dir: str
) -> int | None:
    """Write the next export run and return its number, or None if there are no new commits.

    A run contains appended rows and rows inserted or updated by a merge. Deletes are not
    exported.
    """
    export_folder = Folder(warehouse.spark, export_dir)
    last_run = _max_partition_value(export_folder, "run")
    last_exported_commit = _max_partition_value(
        export_folder / f"run={last_run}", "through_commit"
    )
    latest_commit = warehouse.last_commit
    if latest_commit <= last_exported_commit:
        return None
    upserted_dfs = (
        warehouse.gained(table, commit)
        for commit in warehouse.replacements(table)
        if commit > last_exported_commit
        and not warehouse.has_committed(traceable_label(commit))
    )
    incremental_df = union_all(
        [warehouse.appended(table, last_exported_commit, latest_commit), *upserted_dfs]
    )
    with (export_folder / f"run={last_run + 1}").published() as staging_folder:
        export_rows(
            incremental_df, f"{staging_folder.path}/through_commit={latest_commit}"
        )
    return last_run + 1


def export_sales_incremental(
    spark: SparkSession, data_dir: str, second_load_from: str = "2008-07-01"
) -> DataFrame:
    """Export all sales, export incrementally after each of two loads, and read all runs back.

    A final run has no new commits and is a no-op. Returns each exported sale with its `run`.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, SALES)
    export_dir = scratch_folder(spark, "outbox")
    landed_df = read_table(spark, data_dir, LANDED_FILES)
    export_appended(warehouse, SALES, export_dir)
    for batch_df in trial.split_by_landing_time(landed_df, second_load_from):
        load = validate_new(warehouse, batch_df, [SALES_FILE])
        load.commit(warehouse, append=load.tables())
        export_appended(warehouse, SALES, export_dir)
    export_appended(warehouse, SALES, export_dir)
    return read_export(spark, export_dir, warehouse.read(SALES).schema).drop(
        "through_commit"
    )


def _max_partition_value(folder: Folder, key: str) -> int:
    """Return the highest value among the folder's `<key>=<number>` partitions, or 0 if none."""
    name_parts = (name.partition("=") for name in folder.names())
    return max((int(value) for name, _, value in name_parts if name == key), default=0)
