"""Prevent duplicate rows from resent files, by skipping the files or rolling back their loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.loader import (
    LOAD_HISTORY,
    Load,
    file_status,
    load_landed,
    filter_new_landed_files,
    traceable_label,
    validate_lines,
)
from loadwright.operators.multisets import without_rows
from loadwright.operators.validation import Layouts
from loadwright.operators.versions import get_first_row_per_key
from loadwright.plans import trial
from loadwright.plans.intake.deliveries import (
    FILE_IDENTITY_COLUMNS,
    compute_file_identities,
    find_duplicate_files,
)
from loadwright.sources.lines import (
    filter_data_files,
    get_file_metadata,
    read_landed_lines,
    filter_files,
)
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.sources.text_files import FileSource, read_source_lines
from loadwright.specs import FileLayout, TableSpec, required
from loadwright.storage.scratch import materialize, materialize_counted
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import LAYOUTS, SALES, SALES_FILE

# One row per distinct file content processed by `load_deduplicated_files`, with its original file.
SEEN_CONTENTS = TableSpec(
    "seen_contents",
    required(file_id="BIGINT", file_name="STRING", size="BIGINT", digest="BINARY"),
)


class BackOutError(RuntimeError):
    """The rows loaded from a file can no longer be identified exactly, so none were removed."""


def load_deduplicated_files(
    warehouse: Warehouse, landed: DataFrame, layouts: Layouts = LAYOUTS
) -> Load:
    """Load unprocessed files, skipping any with the same name and content as an earlier file.

    Duplicates are not validated. They are recorded in the load history as 'resent', and their
    outcomes include the `original_file_id`. Content digests are stored, so old files are not reread.
    """
    landed = filter_data_files(
        filter_new_landed_files(warehouse, landed, layouts), layouts
    )
    new_identities = compute_file_identities(landed)
    # Rows from earlier runs have a null `landed_at`, so they sort before all rows from this run.
    all_identities = union_all(
        [warehouse.read(SEEN_CONTENTS), new_identities.drop("folder")]
    )
    originals = get_first_row_per_key(
        all_identities, FILE_IDENTITY_COLUMNS, ["landed_at", "file_id"]
    ).selectExpr(*FILE_IDENTITY_COLUMNS, "file_id AS original_file_id")
    files = materialize(
        skew_safe_lookup(new_identities, originals, FILE_IDENTITY_COLUMNS)
    )
    new_originals = files.filter("file_id = original_file_id")

    lines = read_landed_lines(filter_files(landed, new_originals), layouts)
    load = validate_lines(
        get_file_metadata(files, layouts), lines, layouts, overrule=_mark_resent
    )
    if load.file_count:
        load.commit(warehouse, append={**load.tables(), SEEN_CONTENTS: new_originals})
    return load


def back_out(
    warehouse: Warehouse,
    landed: FileSource,
    layout: FileLayout,
    target_files: DataFrame,
) -> int:
    """Roll back the append load of each `file_id` in `target_files`. Return the removed row count.

    The files are reread, and one occurrence of each of their rows is deleted from the table, so
    identical rows from other files are preserved. The same commit marks the files 'backed out' in
    the load history, after which they are neither loaded nor rolled back again.

    Raises:
        BackOutError: The table was merged or compacted after one of the loads, or a file's row
            count does not match its load history entry.
    """
    table = layout.table
    loaded_files = file_status(warehouse).filter(F.col("table_name") == table.name)
    loaded_files = loaded_files.filter("status = 'loaded'").join(
        target_files.select("file_id"), "file_id", "semi"
    )
    files, file_count = materialize_counted(loaded_files)
    if not file_count:
        return 0
    _require_no_rewrite_since(warehouse, table, files)
    lines = read_source_lines(landed, files, layout)
    load = validate_lines(files.select("file_id", "table_name"), lines, [layout])
    if not files.join(load.outcomes, ["file_id", "loaded_rows"], "anti").isEmpty():
        raise BackOutError(
            f"some files no longer give the rows that they added to {table.name}"
        )

    history_entries = files.withColumns(
        {
            "attempt": F.col("attempt") + 1,
            "status": F.lit("backed out"),
            "loaded_rows": -F.col("loaded_rows"),
        }
    )
    warehouse.commit(
        append={LOAD_HISTORY: history_entries},
        replace={table: without_rows(warehouse.read(table), load.rows(layout))},
        labels=[traceable_label(warehouse.last_commit + 1)],
    )
    return load.row_counts[table.name]


def load_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data files, skipping those that were delivered before with the same content.

    Returns one row per data file, with its status ('loaded', 'failed' or 'resent') and original file.
    """
    load = load_deduplicated_files(
        Warehouse.temporary(spark), read_table(spark, data_dir, LANDED_FILES)
    )
    return load.outcomes.select(
        "file_id", "table_name", "status", "original_file_id", "rejects", "loaded_rows"
    )


def back_out_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all sales files, then roll back the duplicate rows loaded from resent files.

    Returns the final sales table.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, SALES)
    landed = filter_data_files(read_table(spark, data_dir, LANDED_FILES), [SALES_FILE])
    load_landed(warehouse, landed, [SALES_FILE])
    back_out(warehouse, landed, SALES_FILE, find_duplicate_files(landed))
    return warehouse.read(SALES)


def _mark_resent(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn(
        "status", F.expr("IF(file_id = original_file_id, status, 'resent')")
    )


def _require_no_rewrite_since(
    warehouse: Warehouse, table: TableSpec, files: DataFrame
) -> None:
    """Raise BackOutError if the table was merged or compacted after any of the files was loaded.

    A rewrite may have already removed a file's rows and kept identical rows from another file.
    """
    replace_commits = warehouse.replacements(table)
    rewrite_commits = [
        n for n in replace_commits if not warehouse.has_committed(traceable_label(n))
    ]
    if rewrite_commits:
        earlier_loads = warehouse.appended(
            LOAD_HISTORY, after=0, through=max(rewrite_commits)
        )
        if not earlier_loads.join(files, "file_id", "semi").isEmpty():
            raise BackOutError(
                f"{table.name} was rewritten after some of the files were loaded"
            )
