"""Append loads of landed files into the ticket tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import create_literal_df, map_lookup
from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.loader import (
    ERROR_LOG,
    file_status,
    load_landed,
    filter_unattempted_files,
    validate_landed,
    validate_text,
)
from loadwright.operators.validation import Layouts
from loadwright.plans import trial
from loadwright.sources.lines import filter_data_files, get_file_metadata, filter_files
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.sources.text_files import TextFiles
from loadwright.specs import FileLayout
from loadwright.storage.registry import commit_and_register
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import (
    CALENDAR_FILE,
    EVENTS_FILE,
    LAYOUTS,
    LISTINGS_FILE,
    SALES,
    SALES_FILE,
    TABLES,
    USERS_FILE,
    VENUES,
    VENUES_FILE,
)


def load_ready_folders(
    warehouse: Warehouse,
    landed: DataFrame,
    layouts: Layouts = LAYOUTS,
    trigger_file: str = EVENTS_FILE.file_name,
) -> DataFrame:
    """Load the data files of every folder in which a file named `trigger_file` has landed.

    Each file loads or fails independently and is attempted only once. Returns the status of every
    data file: loaded, failed, or still waiting for its folder's trigger file.
    """
    warehouse.create(*(layout.table for layout in layouts))
    files = get_file_metadata(landed, layouts)
    ready_folders = (
        landed.filter(F.col("file_name") == trigger_file).select("folder").distinct()
    )
    ready_files = skew_safe_lookup(
        filter_unattempted_files(warehouse, files), ready_folders, "folder", "semi"
    )
    validate_landed(filter_files(landed, ready_files), layouts).append_to(warehouse)
    return _with_load_status(warehouse, files.select("file_id", "table_name"))


def load_folders(
    warehouse: Warehouse,
    source: TextFiles,
    layouts: Layouts = LAYOUTS,
    trigger_file: str | None = EVENTS_FILE.file_name,
) -> DataFrame:
    """Load file system folders like `load_ready_folders`, splitting large files across tasks.

    If `trigger_file` is None, every folder is ready. The result also includes each `filename`.
    """
    warehouse.create(*(layout.table for layout in layouts))
    files = materialize(source.details(layouts))
    ready_files = filter_unattempted_files(warehouse, files)
    if trigger_file is not None:
        ready_files = ready_files.join(
            source.folders_with(trigger_file), "folder", "semi"
        )
    validate_text(source, materialize(ready_files), layouts).append_to(warehouse)
    return _with_load_status(
        warehouse, files.select("file_id", "table_name", "filename")
    )


def log_rejects(
    warehouse: Warehouse, landed: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Append the rejects of all files to the error log without loading data, and return the log.

    Files already in the log are skipped, so reruns are idempotent.
    """
    if warehouse.has_rows(ERROR_LOG):
        logged_ids = warehouse.read(ERROR_LOG).selectExpr("query AS file_id").distinct()
        landed = filter_files(
            landed, landed.select("file_id").join(logged_ids, "file_id", "anti")
        )
    rejects = validate_landed(landed, layouts).rejects()
    commit_and_register(
        warehouse, [layout.table for layout in layouts], {ERROR_LOG: rejects}
    )
    return warehouse.read(ERROR_LOG)


def compute_control_totals(
    warehouse: Warehouse, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return each table's counts of loaded files, failed files, rejects and rows, and its id sum."""
    tables = [layout.table for layout in layouts]
    table_name = map_lookup("tbl", {table.table_id: table.name for table in tables})
    metric_sources = [
        create_literal_df(
            warehouse.spark, [(table.name,) for table in tables], "table_name"
        ),
        file_status(warehouse).select("table_name", "status"),
        warehouse.read(ERROR_LOG).select(table_name.alias("table_name"), "err_code"),
        *(
            warehouse.read(table).select(
                F.lit(table.name).alias("table_name"),
                F.col(table.id_column).alias("id"),
            )
            for table in tables
        ),
    ]
    id_sum = F.sum(F.col("id").cast("decimal(38,0)"))
    return (
        union_all(metric_sources)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(status = 'loaded') AS files_loaded"),
            F.expr("count_if(status = 'failed') AS files_failed"),
            F.count("err_code").alias("rejects"),
            F.count("id").alias("row_count"),
            F.coalesce(id_sum, F.lit(0)).alias("id_sum"),
        )
        .filter(F.col("table_name").isin([table.name for table in tables]))
    )


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven file types, using each folder's events file as its trigger.

    Returns one row per data file: 'loaded', 'failed' or 'waiting', with reject and loaded row counts.
    """
    return load_ready_folders(
        Warehouse.temporary(spark), read_table(spark, data_dir, LANDED_FILES)
    )


def load_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven file types without waiting for a trigger file.

    Returns each table's control totals; see `compute_control_totals`.
    """
    warehouse = Warehouse.temporary(spark)
    load_landed(warehouse, read_table(spark, data_dir, LANDED_FILES), LAYOUTS)
    return compute_control_totals(warehouse)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated sales files; a file fails at 100 rejects.

    Timestamps are month-first, and a record needs all ten fields. Returns the loaded table.
    """
    return _load_table(Warehouse.temporary(spark), data_dir, SALES_FILE)


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing files with strict field counts; a file fails at 5 rejects.

    Prices are rounded to cents and must then fit their type. Returns the loaded table.
    """
    return _load_table(Warehouse.temporary(spark), data_dir, LISTINGS_FILE)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user file all or nothing, filling missing trailing fields and checking text lengths.

    Fixed-width text is padded with spaces. Returns the loaded table.
    """
    return _load_table(Warehouse.temporary(spark), data_dir, USERS_FILE)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event file all or nothing, with support for quoted names.

    A quoted name cannot span multiple lines. Returns the loaded table.
    """
    return _load_table(Warehouse.temporary(spark), data_dir, EVENTS_FILE)


def load_calendar_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar files, applying the default for `holiday` in files that omit the column.

    In a file where any record has the column, an empty value stays null. Returns the loaded table.
    """
    return _load_table(Warehouse.temporary(spark), data_dir, CALENDAR_FILE)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the venue files to the existing venues without deduplicating."""
    return _load_table(
        trial.create_warehouse_with_copies(spark, data_dir, VENUES),
        data_dir,
        VENUES_FILE,
    )


def load_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files whose quoted names may span multiple lines, and number their records.

    Files that fail are recorded in the load history. Returns the loaded rows with their lineage.
    """
    layout = replace(EVENTS_FILE, multiline=True)
    landed = read_table(spark, data_dir, LANDED_FILES)
    load = load_landed(Warehouse.temporary(spark), landed, [layout])
    record_number = (F.col("line_number") - layout.header_lines).alias("record_number")
    rows = load.rows(layout, "file_id", "line_number")
    return rows.select("file_id", record_number, *layout.table.names)


def load_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected record with its table, file, line, column and reason.

    Returns the log, which keeps each raw line for repair. No table is loaded.
    """
    error_log = log_rejects(
        Warehouse.temporary(spark), read_table(spark, data_dir, LANDED_FILES)
    )
    return error_log.select(
        F.col("query").alias("file_id"),
        "line_number",
        map_lookup("tbl", {table.table_id: table.name for table in TABLES}).alias(
            "table_name"
        ),
        "starttime",
        "filename",
        "raw_line",
        "err_code",
        "err_reason",
        "colname",
    )


def append_sales_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales files to the existing sales across an interruption, a restart and a rerun.

    The first run loads only the earlier files. Each later run reopens the warehouse, receives all
    files and skips those already in the load history. Returns the final table.
    """
    warehouse = trial.create_warehouse_with_copies(spark, data_dir, SALES)
    landed = filter_data_files(read_table(spark, data_dir, LANDED_FILES), [SALES_FILE])
    first_batch, _ = trial.split_by_landing_time(landed)
    for files in (first_batch, landed, landed):
        warehouse = trial.reopen_warehouse(warehouse)
        load_landed(warehouse, files, [SALES_FILE])
    return warehouse.read(SALES)


def _with_load_status(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    statuses = file_status(warehouse).select(
        "file_id", "status", "rejects", "loaded_rows"
    )
    return files.join(statuses, "file_id", "left").fillna(
        {"status": "waiting", "loaded_rows": 0}
    )


def _load_table(warehouse: Warehouse, data_dir: str, layout: FileLayout) -> DataFrame:
    load_landed(
        warehouse, read_table(warehouse.spark, data_dir, LANDED_FILES), [layout]
    )
    return warehouse.read(layout.table)
